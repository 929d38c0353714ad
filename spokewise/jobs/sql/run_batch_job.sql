-- The serving table for main-system archive months 2022-01 to 2022-02.
WITH {cte:_current_stations},
t AS (SELECT * FROM rides
      WHERE NOT starts_with(archive, 'RV-') AND substr(archive, 1, 6) BETWEEN '202201' AND '202202'),
c AS (SELECT start_station_id AS short_name, date_trunc('hour', started_at) AS bucket, count(*) AS n
      FROM t WHERE start_station_id IN (SELECT short_name FROM keys) GROUP BY 1, 2),
spine AS (SELECT short_name, unnest(generate_series(min(bucket), max(bucket), INTERVAL 1 HOUR)) AS bucket
          FROM c GROUP BY 1),
series AS (SELECT short_name, bucket, coalesce(n, 0) AS counts FROM spine LEFT JOIN c USING (short_name, bucket))
SELECT short_name, CAST(hour(bucket) AS INTEGER) AS start_hour, CAST(sum(counts) AS BIGINT) AS counts
FROM series GROUP BY 1, 2
