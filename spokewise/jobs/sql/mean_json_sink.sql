-- same rows as hourly_mean
