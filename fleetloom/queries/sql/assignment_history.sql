SELECT vin, driver_id, start_date, end_date, daily_rate, region,
       CASE WHEN end_date IS NULL THEN 'IN-TRANSIT' ELSE 'ARCHIVED' END AS status
FROM assignment_chains WHERE end_date IS NULL OR end_date > start_date
