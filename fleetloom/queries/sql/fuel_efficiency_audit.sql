WITH legs AS (
    SELECT vin, "timestamp"::DATE AS audit_date, fuel_liters,
           odometer_reading - lag(odometer_reading) OVER (PARTITION BY vin ORDER BY "timestamp", line_id) AS distance
    FROM fuel_clean
), days AS (
    -- Whole millimetres and hundredths of a litre keep the rounding exact.
    SELECT vin, audit_date, sum(round(distance * 1000000)::HUGEINT) AS millimetres,
           sum(round(fuel_liters * 100)::HUGEINT) AS centiliters,
           (2 * millimetres + centiliters) // (2 * centiliters) AS ten_thousandths
    FROM legs
    WHERE distance > 0 AND NOT EXISTS (
        SELECT 1 FROM audit_exclusion_days x
        WHERE applied_by_audit AND exc_date = audit_date AND x.vin IN (legs.vin, 'ALL'))
    GROUP BY vin, audit_date
)
SELECT vin, date_key, model, audit_date, (ten_thousandths / 10000)::FLOAT AS km_per_liter,
       base_kmpl::FLOAT AS baseline_kmpl,
       CASE WHEN ten_thousandths < 88 * round(base_kmpl * 100) THEN 'FLAGGED' ELSE 'OK' END AS status
FROM days JOIN dim_date ON full_date = audit_date JOIN vehicle_models USING (vin)
