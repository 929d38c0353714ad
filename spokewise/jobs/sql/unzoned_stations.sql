-- Stations in no zone.
WITH {cte:_current_stations},
{cte:_station_zones}
SELECT station_id, short_name, name, lon, lat FROM station_zones WHERE ntacode IS NULL
