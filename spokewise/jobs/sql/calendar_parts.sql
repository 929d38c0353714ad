-- Hour, day of month and weekday (Monday 0) of trip start and stop times.
SELECT ride_id, started_at, ended_at,
       CAST(hour(started_at) AS INTEGER) AS start_hour, CAST(day(started_at) AS INTEGER) AS start_day,
       CAST(isodow(started_at) - 1 AS INTEGER) AS start_weekday,
       CAST(hour(ended_at) AS INTEGER) AS stop_hour, CAST(day(ended_at) AS INTEGER) AS stop_day,
       CAST(isodow(ended_at) - 1 AS INTEGER) AS stop_weekday
FROM rides
