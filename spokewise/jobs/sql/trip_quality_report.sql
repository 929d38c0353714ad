-- What is repeated, re-issued, late or unusable in each landed archive.
WITH {cte:_current_stations},
named AS (
  SELECT r.*, try_strptime(regexp_extract(archive, '^(?:[A-Za-z]+-)?(\d{6})-', 1), '%Y%m') AS month,
         row_number() OVER (PARTITION BY r) AS copy FROM rides r),
again AS (SELECT ride_id FROM rides GROUP BY 1 HAVING count(DISTINCT archive) > 1)
SELECT archive, count(*) AS trips, count(*) FILTER (copy > 1) AS repeated,
       count(*) FILTER (ride_id IN (SELECT ride_id FROM again WHERE ride_id IS NOT NULL)) AS reissued,
       CASE WHEN max(month) IS NOT NULL THEN count(*) FILTER (date_trunc('month', started_at) < month) END AS late,
       count(*) FILTER (start_station_id IS NULL) AS no_start, count(*) FILTER (end_station_id IS NULL) AS no_end,
       count(*) FILTER (start_station_id NOT IN (SELECT short_name FROM keys)) AS unknown_start,
       count(*) FILTER (end_station_id NOT IN (SELECT short_name FROM keys)) AS unknown_end,
       count(*) FILTER (ended_at < started_at) AS backwards
FROM named GROUP BY 1
