-- Distinct current stations per zone.
WITH {cte:_current_stations},
{cte:_station_zones}
SELECT ntacode, stations_count FROM zone_sizes
