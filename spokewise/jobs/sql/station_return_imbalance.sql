-- Trips ending minus trips starting, per current station and hour of day.
WITH {cte:_current_stations},
started AS (SELECT start_station_id AS short_name, hour(started_at) AS hour, count(*) AS n FROM rides GROUP BY 1, 2),
ended AS (SELECT end_station_id AS short_name, hour(ended_at) AS hour, count(*) AS n FROM rides GROUP BY 1, 2)
SELECT k.short_name, CAST(h.hour AS INTEGER) AS hour, coalesce(e.n, 0) AS trips_ended,
       coalesce(s.n, 0) AS trips_started, coalesce(e.n, 0) - coalesce(s.n, 0) AS imbalance
FROM keys k CROSS JOIN range(24) h(hour)
LEFT JOIN started s ON s.short_name = k.short_name AND s.hour = h.hour
LEFT JOIN ended e ON e.short_name = k.short_name AND e.hour = h.hour
