-- Every station ever listed, attributes from the newest snapshot listing it.
WITH {cte:_snapshot_members},
r AS (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY last_updated DESC) AS rn,
             min(last_updated) OVER (PARTITION BY station_id) AS first_seen,
             max(last_updated) OVER (PARTITION BY station_id) AS last_seen
      FROM m)
SELECT station_id, short_name, name, lon, lat, capacity, first_seen, last_seen,
       last_seen = (SELECT max(last_updated) FROM station_feed) AS active
FROM r WHERE rn = 1
