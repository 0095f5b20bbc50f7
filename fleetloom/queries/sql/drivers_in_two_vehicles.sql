WITH periods AS (
    SELECT known_driver AS driver_id, min(moment) AS first, count(DISTINCT vin) AS vehicles
    FROM usable_readings
    WHERE known_driver IS NOT NULL AND speed BETWEEN 1 AND 200
    GROUP BY known_driver, time_bucket(INTERVAL 5 MINUTE, moment)
)
SELECT driver_id, first::DATE AS drive_date, count(*) AS periods, max(vehicles) AS most_vehicles,
       min(first) AS first_seen
FROM periods
WHERE vehicles > 1
GROUP BY 1, 2
