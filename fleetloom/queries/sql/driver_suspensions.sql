SELECT *, driver_id IN (SELECT driver_id FROM driver_safety_status WHERE status = 'SUSPENDED') AS shown_in_status
FROM suspension_days
