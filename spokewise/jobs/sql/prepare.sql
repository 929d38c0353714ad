-- Prepared trips: renamed, with calendar parts of start and stop times (load id left out).
SELECT ride_id, started_at AS start_time, ended_at AS stop_time, start_station_id,
       end_station_id AS stop_station_id,
       CAST(hour(started_at) AS INTEGER) AS start_hour, CAST(day(started_at) AS INTEGER) AS start_day,
       CAST(isodow(started_at) - 1 AS INTEGER) AS start_weekday,
       CAST(hour(ended_at) AS INTEGER) AS stop_hour, CAST(day(ended_at) AS INTEGER) AS stop_day,
       CAST(isodow(ended_at) - 1 AS INTEGER) AS stop_weekday
FROM rides
