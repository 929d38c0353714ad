-- Trips with the job's column names.
SELECT ride_id, rideable_type, started_at AS start_time, ended_at AS stop_time, start_station_name,
       start_station_id, end_station_name AS stop_station_name, end_station_id AS stop_station_id,
       start_lat, start_lng, end_lat, end_lng, member_casual, archive
FROM rides
