-- One hourly profile over current and old-layout trips, old ids mapped to short names.
WITH {cte:_current_stations},
e AS (SELECT DISTINCT last_updated, unnest(data.stations) AS s FROM station_feed),
d AS (SELECT CAST(s.legacy_id AS BIGINT) AS legacy_id, last_updated, s.station_id AS station_id,
             s.short_name AS short_name
      FROM e WHERE regexp_full_match(s.legacy_id, '[0-9]+')),
m AS (SELECT legacy_id, arg_max(short_name, (last_updated, station_id, short_name)) AS short_name FROM d GROUP BY 1),
t AS (SELECT start_station_id AS k, started_at FROM rides
      UNION ALL SELECT m.short_name, l.starttime FROM rides_legacy l LEFT JOIN m ON l.start_station_id = m.legacy_id),
c AS (SELECT k AS short_name, date_trunc('hour', started_at) AS bucket, count(*) AS n
      FROM t WHERE k IN (SELECT short_name FROM keys) GROUP BY 1, 2),
spine AS (SELECT short_name, unnest(generate_series(min(bucket), max(bucket), INTERVAL 1 HOUR)) AS bucket
          FROM c GROUP BY 1),
series AS (SELECT short_name, bucket, coalesce(n, 0) AS counts FROM spine LEFT JOIN c USING (short_name, bucket))
SELECT short_name, CAST(hour(bucket) AS INTEGER) AS start_hour, CAST(sum(counts) AS BIGINT) AS counts
FROM series GROUP BY 1, 2
