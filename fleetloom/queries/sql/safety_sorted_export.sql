SELECT row_number() OVER (ORDER BY driver_id, month) AS line_no, driver_id, month, strike_count, current_adjusted_rate,
       status
FROM driver_safety_status
