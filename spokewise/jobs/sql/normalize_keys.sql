-- Old-layout station ids as decimal text.
SELECT bikeid, starttime, CAST(start_station_id AS VARCHAR) AS start_station_id,
       CAST(end_station_id AS VARCHAR) AS end_station_id
FROM rides_legacy
