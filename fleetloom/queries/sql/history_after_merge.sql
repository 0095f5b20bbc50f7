WITH combined AS (
    SELECT * FROM (SELECT * FROM history_before_merge UNION ALL SELECT * FROM admitted_terms WHERE incoming)
    QUALIFY row_number() OVER (PARTITION BY vin, driver_id, start_date ORDER BY incoming DESC) = 1
)
SELECT * FROM (
    SELECT * REPLACE (coalesce(lead(start_date) OVER vehicle, end_date) AS end_date)
    FROM combined
    WINDOW vehicle AS (PARTITION BY vin ORDER BY start_date, daily_rate, driver_id)
) WHERE end_date IS NULL OR end_date > start_date
