-- Trips per start station code that no current station has.
WITH {cte:_current_stations},
{cte:_station_zones}
SELECT start_station_id, count(*) AS trips FROM rides WHERE start_station_id IS NULL OR start_station_id NOT IN (SELECT short_name FROM keys) GROUP BY 1
