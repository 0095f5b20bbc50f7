SELECT vin, window_start, window_start + INTERVAL 600 SECOND AS window_end, count(*) AS readings,
       count(*) FILTER (speed > 110) AS speeding_readings, avg(speed) AS mean_speed, max(speed) AS top_speed
FROM (SELECT *, time_bucket(INTERVAL 300 SECOND, moment) - to_seconds(unnest([0, 300])) AS window_start
    FROM usable_readings)
WHERE speed BETWEEN 0 AND 200 GROUP BY vin, window_start
