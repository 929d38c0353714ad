trips AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY ride_id ORDER BY
        coalesce(TRY_CAST(nullif(regexp_extract(archive, '(^|\D)(\d{4}(0[1-9]|1[0-2]))(\D|$)', 2), '') AS INTEGER), 0) DESC,
        rideable_type DESC NULLS LAST, started_at DESC NULLS LAST, ended_at DESC NULLS LAST,
        start_station_name DESC NULLS LAST, start_station_id DESC NULLS LAST, end_station_name DESC NULLS LAST,
        end_station_id DESC NULLS LAST, start_lat DESC NULLS LAST, start_lng DESC NULLS LAST, end_lat DESC NULLS LAST,
        end_lng DESC NULLS LAST, member_casual DESC NULLS LAST, archive DESC NULLS LAST) AS rn
    FROM rides)
  WHERE rn = 1)
