-- The five nearest of all other stations of the newest snapshot.
WITH {cte:_snapshot_members},
s AS (SELECT * FROM m WHERE last_updated = (SELECT max(last_updated) FROM station_feed) AND lon IS NOT NULL AND lat IS NOT NULL),
pairs AS (
  SELECT a.station_id, a.short_name, b.station_id AS near_station_id, b.short_name AS near_short_name,
         2 * 6371008.8 * asin(least(1, sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS distance_m
  FROM s a JOIN s b ON a.station_id <> b.station_id)
SELECT station_id, CAST(row_number() OVER (PARTITION BY station_id ORDER BY distance_m, near_station_id) AS INTEGER) AS position,
       short_name, near_station_id, near_short_name, distance_m
FROM pairs QUALIFY position <= 5
