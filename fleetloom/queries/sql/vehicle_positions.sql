SELECT vin, moment, lat, long FROM usable_readings WHERE lat BETWEEN -90 AND 90 AND long BETWEEN -180 AND 180
QUALIFY row_number() OVER (PARTITION BY vin, moment ORDER BY lat DESC, long DESC) = 1
