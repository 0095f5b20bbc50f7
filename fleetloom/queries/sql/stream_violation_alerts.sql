SELECT DISTINCT known_driver AS driver_id, vin, moment AS event_timestamp, zone_name,
       coalesce(speed BETWEEN 111 AND 200, false) AS speeding
FROM usable_readings LEFT JOIN zones_clean ON lat BETWEEN min_lat AND max_lat AND long BETWEEN min_long AND max_long
WHERE known_driver IS NOT NULL AND (speeding OR zone_name IS NOT NULL)
