-- Every trip with its start station's current short name, or null.
WITH {cte:_current_stations}
SELECT r.ride_id, r.started_at, r.start_station_id, k.short_name AS start_short_name FROM rides r LEFT JOIN keys k ON r.start_station_id = k.short_name
