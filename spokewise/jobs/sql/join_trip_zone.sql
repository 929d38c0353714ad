-- Every trip with the zone(s) of its matched start station.
WITH {cte:_current_stations},
{cte:_station_zones}
SELECT r.ride_id, r.started_at, k.short_name AS start_short_name, z.ntacode, z.ntaname, z.boroname FROM rides r LEFT JOIN keys k ON r.start_station_id = k.short_name LEFT JOIN (SELECT DISTINCT short_name, ntacode, ntaname, boroname FROM station_zones WHERE ntacode IS NOT NULL) z ON k.short_name = z.short_name
