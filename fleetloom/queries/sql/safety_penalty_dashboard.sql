SELECT region, month, count(DISTINCT driver_id) AS drivers,
       count(DISTINCT driver_id) FILTER (status = 'SUSPENDED') AS suspended_drivers,
       sum(strike_count)::BIGINT AS strikes, sum(base_rate::DECIMAL(18, 2))::DOUBLE AS base_pay,
       sum(total_deduction_amount::DECIMAL(18, 2))::DOUBLE AS deductions, deductions / base_pay AS deduction_share
FROM driver_safety_status JOIN (SELECT driver_id, coalesce(upper(latest_region), 'UNKNOWN') AS region
    FROM driver_dimension) USING (driver_id)
GROUP BY CUBE (region, month) HAVING count(*) > 0
