-- One row per ride id: the greatest row from the archive with the latest month.
WITH {cte:_deduped_trips}
SELECT * FROM trips
