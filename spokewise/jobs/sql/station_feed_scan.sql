-- The current stations with the columns the jobs keep.
WITH {cte:_current_stations}
SELECT station_id, short_name, name, legacy_id, lon, lat FROM stations
