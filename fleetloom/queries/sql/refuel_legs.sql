SELECT line_id, vin, fill_time, fuel_liters, date_diff('second', lag(fill_time) OVER fills, fill_time) AS gap_seconds,
       greatest(odometer_reading - lag(odometer_reading) OVER fills, 0) AS distance_km,
       coalesce(odometer_reading < lag(odometer_reading) OVER fills, false) AS "rollback"
FROM fuel_values WHERE vin IS NOT NULL AND odometer_reading IS NOT NULL AND fill_time IS NOT NULL
WINDOW fills AS (PARTITION BY vin ORDER BY fill_time, line_id)
