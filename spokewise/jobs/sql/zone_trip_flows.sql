-- Every distinct trip end tested against every zone edge at its latitude.
WITH {cte:_current_stations},
{cte:_station_zones},
points AS (
  SELECT DISTINCT lng, lat, CAST(lng AS DECIMAL(20,11)) AS x, CAST(lat AS DECIMAL(20,11)) AS y
  FROM (SELECT start_lng AS lng, start_lat AS lat FROM rides UNION ALL SELECT end_lng, end_lat FROM rides)
  WHERE lng IS NOT NULL AND lat IS NOT NULL),
tests AS (
  SELECT lng, lat, x, y, e.*, (x2 - x1) * (y - y1) - (x - x1) * (y2 - y1) AS crs
  FROM points JOIN zedges e ON y >= least(y1, y2) AND y <= greatest(y1, y2)),
located AS (
  SELECT DISTINCT lng, lat, ntacode FROM (
    SELECT lng, lat, ntacode, p, bool_or(crs = 0 AND x BETWEEN least(x1, x2) AND greatest(x1, x2)) AS on_ring,
           sum(CASE WHEN (y1 > y) <> (y2 > y) AND (crs > 0) = (y2 > y1) THEN 1 ELSE 0 END) AS crossings
    FROM tests GROUP BY ALL)
  WHERE on_ring OR crossings % 2 = 1)
SELECT a.ntacode AS start_ntacode, b.ntacode AS end_ntacode, count(*) AS trips
FROM rides LEFT JOIN located a ON start_lng = a.lng AND start_lat = a.lat
LEFT JOIN located b ON end_lng = b.lng AND end_lat = b.lat
GROUP BY 1, 2
