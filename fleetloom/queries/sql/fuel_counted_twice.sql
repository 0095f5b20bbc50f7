SELECT transaction_id, arg_max(vin, line_id) AS vin, count(*) AS copies,
       round(sum(fuel_liters) - arg_max(fuel_liters, line_id), 2) AS surplus_liters,
       count(DISTINCT (vin, fuel_liters, odometer_reading, "timestamp")) > 1 AS values_differ
FROM fuel_clean
GROUP BY transaction_id
HAVING copies > 1
