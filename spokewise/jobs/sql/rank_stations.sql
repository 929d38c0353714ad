-- Dense rank by trips within each zone.
WITH {cte:_current_stations},
{cte:_station_zones}
SELECT short_name, ntacode, station_rank FROM zone_ranks
