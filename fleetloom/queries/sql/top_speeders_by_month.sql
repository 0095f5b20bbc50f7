WITH months AS (
    SELECT strftime(moment, '%Y-%m') AS month, known_driver AS driver_id,
           count(DISTINCT (vin, moment)) AS speeding_readings,
           count(DISTINCT moment::DATE) AS speeding_days, max(speed) AS top_speed
    FROM usable_readings WHERE known_driver IS NOT NULL AND speed BETWEEN 111 AND 200 GROUP BY 1, 2
)
SELECT month, (row_number()
           OVER (PARTITION BY month ORDER BY speeding_readings DESC, top_speed DESC, driver_id))::INT AS place,
       driver_id, speeding_readings, speeding_days, top_speed
FROM months QUALIFY place <= 10
