-- Every station-zone row with rank and zone size.
WITH {cte:_current_stations},
{cte:_station_zones}
SELECT z.station_id, z.short_name, z.name, z.boroname, z.ntaname, z.ntacode, z.lon, z.lat, r.station_rank, r.stations_count FROM station_zones z LEFT JOIN zone_ranks r ON z.short_name = r.short_name AND z.ntacode = r.ntacode
