-- Trips per zone and start station.
WITH {cte:_current_stations},
{cte:_station_zones}
SELECT ntacode, short_name, trips FROM zone_trips
