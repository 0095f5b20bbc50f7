WITH fills AS (
    SELECT * FROM fuel_clean QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY line_id DESC) = 1
)
SELECT coalesce(driver_id, 'UNASSIGNED') AS driver_id, strftime("timestamp", '%Y-%m') AS month, count(*) AS fills,
       count(DISTINCT f.vin) AS vehicles, sum(fuel_liters::DECIMAL(18, 2))::DOUBLE AS liters
FROM fills f LEFT JOIN assignment_history h
  ON f.vin = h.vin AND start_date <= "timestamp" AND "timestamp" < coalesce(end_date, 'infinity')
GROUP BY 1, 2
