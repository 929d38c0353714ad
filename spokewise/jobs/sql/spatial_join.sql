-- Each current station with every zone it intersects, exact decimal ray casting.
WITH {cte:_current_stations},
{cte:_station_zones}
SELECT * FROM station_zones
