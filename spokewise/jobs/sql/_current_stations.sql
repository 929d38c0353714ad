cur AS (
  SELECT DISTINCT unnest(data.stations) AS s FROM station_feed
  WHERE last_updated = (SELECT max(last_updated) FROM station_feed)),
stations AS (
  SELECT DISTINCT s.station_id AS station_id, s.short_name AS short_name, s.name AS name,
         s.legacy_id AS legacy_id, s.lon AS lon, s.lat AS lat FROM cur),
keys AS (SELECT DISTINCT short_name FROM stations WHERE short_name IS NOT NULL)
