-- Main-system trips of archive months 2022-01 to 2022-02.
SELECT ride_id, started_at, start_station_id, archive, 'main' AS system,
       make_date(CAST(substr(archive, 1, 4) AS INTEGER), CAST(substr(archive, 5, 2) AS INTEGER), 1) AS source_month
FROM rides
WHERE NOT starts_with(archive, 'RV-') AND substr(archive, 1, 6) BETWEEN '202201' AND '202202'
