SELECT vin, moment AS last_seen, lat, long, speed, driver_id FROM usable_readings
WHERE lat BETWEEN -90 AND 90 AND long BETWEEN -180 AND 180 AND moment < '2026-06-01'
QUALIFY row_number() OVER (PARTITION BY vin
    ORDER BY moment DESC, lat DESC, long DESC, speed DESC NULLS LAST, driver_id DESC NULLS LAST) = 1
