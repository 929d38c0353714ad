-- same rows as ranked_stations, columns station_id, short_name, name, ntacode, ntaname, boroname, lon, lat, station_rank, stations_count
