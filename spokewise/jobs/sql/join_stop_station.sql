-- Every trip with its end station's current short name, or null.
WITH {cte:_current_stations}
SELECT r.ride_id, r.ended_at, r.end_station_id, k.short_name AS stop_short_name FROM rides r LEFT JOIN keys k ON r.end_station_id = k.short_name
