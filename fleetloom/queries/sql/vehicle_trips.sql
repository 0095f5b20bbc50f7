WITH moments AS (
    SELECT vin, moment, max(speed) FILTER (speed BETWEEN 0 AND 200) AS speed,
           moment > lag(moment) OVER (PARTITION BY vin ORDER BY moment) + INTERVAL 900 SECOND AS after_pause
    FROM usable_readings GROUP BY 1, 2
)
SELECT vin, min(moment) AS trip_start, max(moment) AS trip_end, count(*) AS readings, max(speed) AS top_speed
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY vin ORDER BY moment) AS trip FROM moments)
GROUP BY vin, trip
