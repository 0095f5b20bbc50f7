WITH moments AS (
    SELECT known_driver, moment, speed,
           moment > lag(moment) OVER (PARTITION BY known_driver ORDER BY moment) + INTERVAL 1800 SECOND AS after_pause
    FROM usable_readings WHERE known_driver IS NOT NULL AND speed BETWEEN 1 AND 200
)
SELECT known_driver AS driver_id, min(moment) AS session_start, max(moment) AS session_end, count(*) AS readings,
       max(speed) AS top_speed
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY known_driver ORDER BY moment) AS stretch FROM moments)
GROUP BY known_driver, stretch
