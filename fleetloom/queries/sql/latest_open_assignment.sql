SELECT vin, line_id, driver_id, start_date, daily_rate,
       count(DISTINCT (driver_id, start_date)) OVER (PARTITION BY vin) AS open_terms
FROM assignment_values WHERE vin IS NOT NULL AND driver_id IS NOT NULL AND start_date IS NOT NULL AND end_date IS NULL
QUALIFY row_number() OVER (PARTITION BY vin ORDER BY start_date DESC, line_id DESC) = 1
