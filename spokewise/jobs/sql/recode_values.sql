-- Old-layout gender codes decoded to words.
SELECT bikeid, starttime, tripduration,
       CASE gender WHEN 0 THEN 'unknown' WHEN 1 THEN 'male' WHEN 2 THEN 'female'
            ELSE CAST(gender AS VARCHAR) END AS gender
FROM rides_legacy
