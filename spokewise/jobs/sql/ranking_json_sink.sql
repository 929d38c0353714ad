-- same rows as join_zone_size
