SELECT driver_id, vin, start_date, suspended_on
FROM asset_history JOIN suspension_days USING (driver_id)
WHERE status = 'IN-TRANSIT'
