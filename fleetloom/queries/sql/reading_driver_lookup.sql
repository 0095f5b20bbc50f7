WITH moments AS (
    SELECT vin, moment, list(upper(trim(driver_id, ' '))) AS named FROM usable_readings GROUP BY 1, 2
), bookings AS (
    SELECT * FROM assignment_values WHERE vin IS NOT NULL AND driver_id IS NOT NULL AND start_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY vin, start_date ORDER BY line_id DESC) = 1
)
SELECT m.vin, moment AS event_timestamp,
       CASE WHEN line_id IS NULL THEN 'NONE' WHEN end_date < moment THEN 'EXPIRED'
            WHEN list_contains(named, upper(driver_id)) THEN 'MATCH' ELSE 'OTHER_DRIVER' END AS outcome,
       upper(driver_id) AS booked_driver_id, daily_rate
FROM moments m ASOF LEFT JOIN bookings b ON m.vin = b.vin AND moment >= start_date
