WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY source_file, transaction_id ORDER BY line_id) > 1 AS repeated
    FROM fuel_values
), spaced AS (
    SELECT *, date_diff('second',
               lag(fill_time) OVER (PARTITION BY source_file, vin, repeated ORDER BY fill_time NULLS FIRST, line_id),
               fill_time) AS gap
    FROM numbered
)
SELECT *, CASE WHEN repeated THEN 'Duplicate Transaction ID' ELSE coalesce(nullif(concat_ws(' | ',
    CASE WHEN transaction_id IS NULL OR NOT regexp_full_match(transaction_id, 'TXN_[0-9]{7,}')
        THEN 'Invalid TXN_ID' END,
    CASE WHEN vin IS NULL OR length(vin) <> 8 THEN 'Invalid VIN' END,
    CASE WHEN fill_time IS NULL OR year(fill_time) NOT BETWEEN 2000 AND 2029 THEN 'Invalid Timestamp' END,
    CASE WHEN fuel_liters IS NULL OR fuel_liters NOT BETWEEN 1 AND 1000 THEN 'Fuel out of range' END,
    CASE WHEN odometer_reading IS NULL OR odometer_reading <= 0 OR odometer_reading > 2000000
        THEN 'Odometer out of range' END,
    CASE WHEN fuel_liters > 1000 AND odometer_reading < 1000 THEN 'Potential Fuel/Odo Swap' END,
    CASE WHEN gap < 3600 THEN 'Refuel gap < 60min' END
), ''), CASE WHEN vin NOT IN (SELECT vin FROM registry_clean)
    THEN 'VIN Not Found in Vehicle Registry' END) END AS reason
FROM spaced
