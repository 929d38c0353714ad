-- Newest upload of each path without a committed load finished at or after it.
WITH latest AS (SELECT path, max(modification_time) AS modification_time FROM trip_archives GROUP BY 1),
l AS (SELECT DISTINCT a.path, a.modification_time, a.length
      FROM trip_archives a JOIN latest USING (path, modification_time))
SELECT path, modification_time, length FROM l
WHERE NOT EXISTS (SELECT 1 FROM load_log g
                  WHERE g.archive = l.path AND g.status = 'committed'
                    AND g.finished_at >= l.modification_time)
