-- same rows as ranked_stations
