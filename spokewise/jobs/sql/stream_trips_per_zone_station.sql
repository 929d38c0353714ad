-- same rows as trips_per_zone_station
