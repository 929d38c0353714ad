-- Current and old-layout trips stacked by column name, old station ids as text.
SELECT * FROM rides
UNION ALL BY NAME
SELECT * REPLACE (CAST(start_station_id AS VARCHAR) AS start_station_id,
                  CAST(end_station_id AS VARCHAR) AS end_station_id)
FROM rides_legacy
