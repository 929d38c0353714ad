-- The lowest, highest and last balance of bikes per current station and day.
WITH {cte:_current_stations},
{cte:_deduped_trips},
moves AS (
  SELECT start_station_id AS short_name, started_at AS moment, -1 AS change FROM trips
  UNION ALL SELECT end_station_id, ended_at, 1 FROM trips),
balances AS (
  SELECT short_name, CAST(moment AS DATE) AS date, change,
         sum(change) OVER (PARTITION BY short_name, CAST(moment AS DATE) ORDER BY moment
                           RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS balance
  FROM moves WHERE short_name IN (SELECT short_name FROM keys))
SELECT short_name, date, CAST(greatest(-min(balance), 0) AS BIGINT) AS bikes_needed,
       CAST(greatest(max(balance), 0) AS BIGINT) AS docks_needed, CAST(sum(change) AS BIGINT) AS net_change
FROM balances GROUP BY 1, 2
