-- same rows as hourly_profile
