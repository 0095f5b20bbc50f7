SELECT vin, driver_id, start_date,
       CASE WHEN o.daily_rate IS NULL THEN 'INSERTED' WHEN n.daily_rate IS NULL THEN 'REMOVED'
            WHEN o.end_date IS NULL AND n.end_date IS NOT NULL THEN 'CLOSED' ELSE 'UPDATED' END AS change,
       o.end_date AS old_end_date, n.end_date AS new_end_date,
       o.daily_rate AS old_daily_rate, n.daily_rate AS new_daily_rate
FROM history_before_merge o FULL JOIN history_after_merge n USING (vin, driver_id, start_date)
WHERE o.end_date IS DISTINCT FROM n.end_date
   OR o.daily_rate IS DISTINCT FROM n.daily_rate
   OR o.region IS DISTINCT FROM n.region
