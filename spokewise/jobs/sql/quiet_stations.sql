-- More than a day between successive trips of a current station, or since its last one.
WITH {cte:_current_stations},
t AS (
  SELECT start_station_id AS short_name, started_at AS quiet_from,
         lead(started_at) OVER (PARTITION BY start_station_id ORDER BY started_at) AS quiet_until
  FROM rides WHERE start_station_id IN (SELECT short_name FROM keys))
SELECT * FROM t WHERE coalesce(quiet_until, (SELECT max(started_at) FROM rides)) - quiet_from > INTERVAL 24 HOURS
UNION ALL
SELECT short_name, NULL, NULL FROM keys WHERE short_name NOT IN (SELECT short_name FROM t)
