-- Stations on two or more zones.
WITH {cte:_current_stations},
{cte:_station_zones}
SELECT station_id, short_name, count(DISTINCT ntacode) AS zones, list_sort(list(DISTINCT ntacode)) AS ntacodes FROM station_zones WHERE ntacode IS NOT NULL GROUP BY 1, 2 HAVING count(DISTINCT ntacode) >= 2
