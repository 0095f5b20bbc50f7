WITH latest AS (
    SELECT * FROM assignment_checks WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY vin, driver_id, start_date ORDER BY line_id DESC) = 1
)
SELECT * REPLACE (coalesce(lead(start_date) OVER vehicle, end_date) AS end_date)
FROM latest
WINDOW vehicle AS (PARTITION BY vin ORDER BY start_date, daily_rate, driver_id)
