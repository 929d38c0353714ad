-- Ranks with the zone's station count.
WITH {cte:_current_stations},
{cte:_station_zones}
SELECT short_name, ntacode, station_rank, stations_count FROM zone_ranks
