-- Hourly profile with one gap-filled series per system ('RV' archives or 'main') and station.
WITH cur AS (
  SELECT DISTINCT unnest(data.stations) AS s FROM station_feed
  WHERE last_updated = (SELECT max(last_updated) FROM station_feed)),
keys AS (SELECT DISTINCT s.short_name AS short_name FROM cur WHERE s.short_name IS NOT NULL),
c AS (
  SELECT CASE WHEN starts_with(archive, 'RV-') THEN 'RV' ELSE 'main' END AS system,
         start_station_id AS short_name, date_trunc('hour', started_at) AS bucket, count(*) AS n
  FROM rides WHERE start_station_id IN (SELECT short_name FROM keys) GROUP BY 1, 2, 3),
spine AS (
  SELECT system, short_name, unnest(generate_series(min(bucket), max(bucket), INTERVAL 1 HOUR)) AS bucket
  FROM c GROUP BY 1, 2),
series AS (SELECT system, short_name, bucket, coalesce(n, 0) AS counts
           FROM spine LEFT JOIN c USING (system, short_name, bucket))
SELECT system, short_name, CAST(hour(bucket) AS INTEGER) AS start_hour, CAST(sum(counts) AS BIGINT) AS counts
FROM series GROUP BY 1, 2, 3
