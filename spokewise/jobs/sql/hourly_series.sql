-- Trips per current station and clock hour, every hour of the station's span.
WITH cur AS (
  SELECT DISTINCT unnest(data.stations) AS s FROM station_feed
  WHERE last_updated = (SELECT max(last_updated) FROM station_feed)),
keys AS (SELECT DISTINCT s.short_name AS short_name FROM cur WHERE s.short_name IS NOT NULL),
c AS (
  SELECT start_station_id AS short_name, date_trunc('hour', started_at) AS bucket, count(*) AS n
  FROM rides WHERE start_station_id IN (SELECT short_name FROM keys) GROUP BY 1, 2),
spine AS (
  SELECT short_name, unnest(generate_series(min(bucket), max(bucket), INTERVAL 1 HOUR)) AS bucket
  FROM c GROUP BY 1)
SELECT short_name, bucket, CAST(coalesce(n, 0) AS BIGINT) AS counts
FROM spine LEFT JOIN c USING (short_name, bucket)
