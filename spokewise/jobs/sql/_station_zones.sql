zprops AS (
  SELECT list_filter(map_entries(properties), lambda e: lower(e.key) = 'ntacode')[1].value AS ntacode,
         list_filter(map_entries(properties), lambda e: lower(e.key) = 'ntaname')[1].value AS ntaname,
         list_filter(map_entries(properties), lambda e: lower(e.key) = 'boroname')[1].value AS boroname,
         CASE geometry.type WHEN 'Polygon' THEN [TRY_CAST(geometry.coordinates AS DOUBLE[][][])]
              ELSE TRY_CAST(geometry.coordinates AS DOUBLE[][][][]) END AS mp
  FROM zones),
zparts AS (SELECT ntacode, unnest(generate_series(1, len(mp))) AS p, mp FROM zprops),
zrings AS (SELECT ntacode, p, unnest(mp[p]) AS ring FROM zparts),
zverts AS (SELECT ntacode, p, ring, unnest(generate_series(1, len(ring))) AS i FROM zrings),
zedges AS (
  SELECT ntacode, p,
         CAST(ring[i][1] AS DECIMAL(20,11)) AS x1, CAST(ring[i][2] AS DECIMAL(20,11)) AS y1,
         CAST(ring[CASE WHEN i = len(ring) THEN 1 ELSE i + 1 END][1] AS DECIMAL(20,11)) AS x2,
         CAST(ring[CASE WHEN i = len(ring) THEN 1 ELSE i + 1 END][2] AS DECIMAL(20,11)) AS y2
  FROM zverts),
ztests AS (
  SELECT s.station_id, s.short_name, s.name, s.lon, s.lat, e.ntacode, e.p,
         (e.x2 - e.x1) * (CAST(s.lat AS DECIMAL(20,11)) - e.y1)
           - (CAST(s.lon AS DECIMAL(20,11)) - e.x1) * (e.y2 - e.y1) AS crs,
         CAST(s.lon AS DECIMAL(20,11)) AS x, CAST(s.lat AS DECIMAL(20,11)) AS y, e.x1, e.y1, e.x2, e.y2
  FROM stations s, zedges e
  WHERE s.lon IS NOT NULL AND s.lat IS NOT NULL),
zhits AS (
  SELECT DISTINCT station_id, short_name, name, lon, lat, ntacode FROM (
    SELECT station_id, short_name, name, lon, lat, ntacode, p,
           bool_or(crs = 0 AND x BETWEEN least(x1, x2) AND greatest(x1, x2)
                   AND y BETWEEN least(y1, y2) AND greatest(y1, y2)) AS on_ring,
           sum(CASE WHEN (y1 > y) <> (y2 > y) AND (crs > 0) = (y2 > y1) THEN 1 ELSE 0 END) AS crossings
    FROM ztests GROUP BY ALL)
  WHERE on_ring OR crossings % 2 = 1),
station_zones AS (
  SELECT s.station_id, s.short_name, s.name, z.boroname, z.ntaname, h.ntacode, s.lon, s.lat
  FROM stations s
  LEFT JOIN zhits h ON s.station_id IS NOT DISTINCT FROM h.station_id
       AND s.short_name IS NOT DISTINCT FROM h.short_name AND s.name IS NOT DISTINCT FROM h.name
       AND s.lon IS NOT DISTINCT FROM h.lon AND s.lat IS NOT DISTINCT FROM h.lat
  LEFT JOIN (SELECT DISTINCT ntacode, ntaname, boroname FROM zprops) z ON h.ntacode = z.ntacode),
zone_trips AS (
  SELECT z.ntacode, r.start_station_id AS short_name, count(*) AS trips
  FROM rides r JOIN (SELECT DISTINCT short_name, ntacode FROM station_zones WHERE ntacode IS NOT NULL) z
    ON r.start_station_id = z.short_name
  GROUP BY 1, 2),
zone_sizes AS (
  SELECT ntacode, count(DISTINCT station_id) AS stations_count FROM station_zones
  WHERE ntacode IS NOT NULL GROUP BY 1),
zone_ranks AS (
  SELECT t.short_name, t.ntacode,
         CAST(dense_rank() OVER (PARTITION BY t.ntacode ORDER BY t.trips DESC) AS INTEGER) AS station_rank,
         s.stations_count
  FROM zone_trips t LEFT JOIN zone_sizes s USING (ntacode))
