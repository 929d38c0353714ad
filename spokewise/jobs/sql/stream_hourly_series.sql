-- Trips per current station and clock hour, hours with trips only.
WITH cur AS (
  SELECT DISTINCT unnest(data.stations) AS s FROM station_feed
  WHERE last_updated = (SELECT max(last_updated) FROM station_feed)),
keys AS (SELECT DISTINCT s.short_name AS short_name FROM cur WHERE s.short_name IS NOT NULL)
SELECT start_station_id AS short_name, date_trunc('hour', started_at) AS bucket, count(*) AS counts
FROM rides WHERE start_station_id IN (SELECT short_name FROM keys) GROUP BY 1, 2
