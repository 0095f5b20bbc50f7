SELECT kept.vin, kept.driver_id, kept.start_date, delivered.end_date AS delivered_end, kept.end_date,
       CASE WHEN delivered.end_date IS NULL THEN 'CLOSED'
            WHEN kept.end_date > delivered.end_date THEN 'EXTENDED' ELSE 'SHORTENED' END AS adjustment,
       (kept.end_date::DATE - delivered.end_date::DATE)::INT AS days,
       (kept.daily_rate::DECIMAL(20, 2) * days)::DOUBLE AS pay_effect
FROM assignment_chains kept JOIN assignment_values delivered USING (line_id)
WHERE kept.end_date > kept.start_date AND kept.end_date IS DISTINCT FROM delivered.end_date
