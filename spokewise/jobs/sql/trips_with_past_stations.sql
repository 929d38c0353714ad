-- Every snapshot that lists the start station, the nearest in time first.
WITH elements AS (SELECT DISTINCT last_updated, unnest(data.stations) AS s FROM station_feed),
listed AS (
  SELECT s.short_name AS short_name, last_updated AS snapshot, s.station_id AS station_id, s.name AS station_name, s.lon AS lon,
         s.lat AS lat, s.capacity AS capacity
  FROM elements
  QUALIFY row_number() OVER (PARTITION BY s.short_name, last_updated ORDER BY s.station_id DESC NULLS LAST, s.name DESC NULLS LAST,
                             s.lon DESC NULLS LAST, s.lat DESC NULLS LAST, s.capacity DESC NULLS LAST) = 1),
r AS (SELECT row_number() OVER () AS n, ride_id, started_at, start_station_id FROM rides)
SELECT ride_id, started_at, start_station_id, snapshot, station_id, station_name, lon, lat, capacity
FROM r LEFT JOIN listed ON start_station_id = short_name
QUALIFY row_number() OVER (PARTITION BY n ORDER BY abs(epoch_us(started_at) - snapshot * 1000000), snapshot) = 1
