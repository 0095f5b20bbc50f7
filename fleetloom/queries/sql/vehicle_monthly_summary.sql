WITH driving AS (
    SELECT vin, month, count(DISTINCT violation_date) AS days_driven, sum(strike_flag)::BIGINT AS strikes
    FROM violation_events GROUP BY 1, 2
), fuelling AS (
    SELECT vin, strftime("timestamp", '%Y-%m') AS month, count(*) AS fills, round(sum(fuel_liters), 2) AS liters
    FROM (SELECT * FROM fuel_clean QUALIFY line_id = max(line_id) OVER (PARTITION BY transaction_id)) GROUP BY 1, 2
), servicing AS (
    SELECT vin, strftime(service_date, '%Y-%m') AS month, count(DISTINCT service_date) AS workshop_days
    FROM maintenance_clean GROUP BY 1, 2
)
SELECT vin, month, coalesce(COLUMNS(* EXCLUDE (vin, month)), 0)
FROM (SELECT * FROM driving FULL JOIN fuelling USING (vin, month) FULL JOIN servicing USING (vin, month))
