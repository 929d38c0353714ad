-- Bikes left at one station and next taken from another.
WITH trips AS (SELECT DISTINCT bikeid, starttime, stoptime, start_station_id, end_station_id FROM rides_legacy),
pairs AS (
  SELECT end_station_id AS from_station_id,
         lead(start_station_id) OVER (PARTITION BY bikeid ORDER BY starttime, stoptime NULLS FIRST,
                                      start_station_id NULLS FIRST, end_station_id NULLS FIRST) AS to_station_id
  FROM trips)
SELECT from_station_id, to_station_id, count(*) AS moves FROM pairs WHERE from_station_id <> to_station_id GROUP BY 1, 2
