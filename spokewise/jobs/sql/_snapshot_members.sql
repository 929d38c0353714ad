m AS (
  SELECT DISTINCT last_updated, s.station_id AS station_id, s.short_name AS short_name, s.name AS name,
         s.lon AS lon, s.lat AS lat, s.capacity AS capacity
  FROM (SELECT last_updated, unnest(data.stations) AS s FROM station_feed))
