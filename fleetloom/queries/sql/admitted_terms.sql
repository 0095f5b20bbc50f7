-- The terms that pass validation and bidding, with those of the newest file marked as incoming.
SELECT vin, driver_id, start_date, end_date, daily_rate, region,
       source_file = (SELECT max(source_file) FROM vehicle_assignment) AS incoming
FROM assignment_checks WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY incoming, vin, driver_id, start_date ORDER BY line_id DESC) = 1
