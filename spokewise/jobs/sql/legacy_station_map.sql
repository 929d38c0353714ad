-- Old numeric station ids mapped through the newest snapshot listing them.
WITH e AS (SELECT DISTINCT last_updated, unnest(data.stations) AS s FROM station_feed),
d AS (SELECT CAST(s.legacy_id AS BIGINT) AS legacy_id, last_updated, s.station_id AS station_id,
             s.short_name AS short_name
      FROM e WHERE regexp_full_match(s.legacy_id, '[0-9]+'))
SELECT legacy_id, arg_max(station_id, (last_updated, station_id, short_name)) AS station_id,
       arg_max(short_name, (last_updated, station_id, short_name)) AS short_name
FROM d GROUP BY 1
