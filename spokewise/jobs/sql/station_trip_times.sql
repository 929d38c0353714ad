-- Trips and median ride time from each current station to each other one.
WITH {cte:_current_stations}
SELECT start_station_id AS start_short_name, end_station_id AS stop_short_name, count(*) AS trips,
       median(date_diff('microsecond', started_at, ended_at)) / 1e6 AS median_seconds
FROM rides
WHERE start_station_id IN (SELECT short_name FROM keys) AND end_station_id IN (SELECT short_name FROM keys)
  AND ended_at >= started_at
GROUP BY 1, 2
