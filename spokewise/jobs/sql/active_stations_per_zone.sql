-- Distinct start stations with trips per zone.
WITH {cte:_current_stations},
{cte:_station_zones}
SELECT ntacode, count(*) AS stations_count FROM zone_trips GROUP BY 1
