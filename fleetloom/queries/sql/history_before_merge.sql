SELECT * FROM (
    SELECT * REPLACE (coalesce(lead(start_date) OVER vehicle, end_date) AS end_date)
    FROM admitted_terms WHERE NOT incoming
    WINDOW vehicle AS (PARTITION BY vin ORDER BY start_date, daily_rate, driver_id)
) WHERE end_date IS NULL OR end_date > start_date
