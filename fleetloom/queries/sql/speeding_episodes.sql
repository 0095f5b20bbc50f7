WITH moments AS (
    SELECT vin, moment, max(speed) AS fastest,
           moment > lag(moment) OVER (PARTITION BY vin ORDER BY moment) + INTERVAL 300 SECOND AS after_pause
    FROM usable_readings WHERE speed BETWEEN 0 AND 200 GROUP BY 1, 2
)
SELECT vin, min(moment) AS episode_start, max(moment) AS episode_end, count(*) AS readings, max(fastest) AS top_speed,
       avg(fastest) AS mean_speed
FROM (SELECT *, count(*) FILTER (after_pause OR fastest <= 110) OVER (PARTITION BY vin ORDER BY moment) AS episode
    FROM moments)
WHERE fastest > 110 GROUP BY vin, episode
