-- One row per station and maximal run of consecutive snapshots with equal attributes.
WITH {cte:_snapshot_members},
s AS (SELECT last_updated, row_number() OVER (ORDER BY last_updated) AS idx
      FROM (SELECT DISTINCT last_updated FROM station_feed)),
x AS (SELECT m.*, s.idx,
             s.idx - row_number() OVER (PARTITION BY station_id, short_name, name, lon, lat, capacity
                                        ORDER BY s.idx) AS run
      FROM m JOIN s USING (last_updated)),
v AS (SELECT station_id, short_name, name, lon, lat, capacity, min(last_updated) AS valid_from,
             max(idx) AS last_idx
      FROM x GROUP BY station_id, short_name, name, lon, lat, capacity, run)
SELECT v.station_id, v.valid_from, s2.last_updated AS valid_to, v.short_name, v.name, v.lon, v.lat, v.capacity
FROM v LEFT JOIN s s2 ON s2.idx = v.last_idx + 1
