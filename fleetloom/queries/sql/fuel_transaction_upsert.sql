SELECT transaction_id, source_file, vin, fuel_liters, odometer_reading, fill_time AS "timestamp",
       count(DISTINCT source_file) OVER (PARTITION BY transaction_id) AS deliveries
FROM fuel_values WHERE transaction_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY source_file DESC, line_id) = 1
