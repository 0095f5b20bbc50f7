SELECT driver_id, min(start_date) OVER driver AS first_start, count(*) OVER driver AS assignments,
       count(DISTINCT vin) OVER driver AS vehicles,
       count(*) FILTER (status = 'IN-TRANSIT') OVER driver AS open_assignments,
       vin AS latest_vin, daily_rate AS latest_daily_rate, region AS latest_region
FROM assignment_history WINDOW driver AS (PARTITION BY driver_id)
QUALIFY row_number() OVER (PARTITION BY driver_id ORDER BY start_date DESC, vin DESC) = 1
