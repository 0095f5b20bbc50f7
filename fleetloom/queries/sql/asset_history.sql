SELECT vin, driver_id, start_date, CASE WHEN closing THEN TIMESTAMP '2026-06-01' ELSE end_date END AS end_date,
       daily_rate, region,
       CASE WHEN closing THEN 'ARCHIVED' ELSE status END AS status
FROM (
    SELECT *, status = 'IN-TRANSIT'
               AND driver_id IN (SELECT driver_id FROM driver_safety_status WHERE status = 'SUSPENDED') AS closing
    FROM assignment_history
)
