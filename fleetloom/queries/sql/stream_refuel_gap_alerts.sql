SELECT vin, transaction_id, fill_time, lag(transaction_id) OVER fills AS previous_transaction_id,
       lag(fill_time) OVER fills AS previous_time
FROM (SELECT DISTINCT vin, transaction_id, fill_time FROM fuel_values)
WHERE vin IS NOT NULL AND transaction_id IS NOT NULL AND fill_time IS NOT NULL
WINDOW fills AS (PARTITION BY vin ORDER BY fill_time, transaction_id)
QUALIFY fill_time < previous_time + INTERVAL 1 HOUR
