-- same rows as spatial_join, columns station_id, short_name, name, ntacode, ntaname, boroname, lon, lat
