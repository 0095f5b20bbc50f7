SELECT coalesce(upper(region), 'UNKNOWN') AS region, strftime(start_date, '%Y-%m') AS month, count(*) AS started,
       count(*) FILTER (previous_driver <> driver_id) AS handovers,
       count(*) FILTER (status = 'IN-TRANSIT') AS still_open,
       avg((epoch(end_date) - epoch(start_date)) / 86400) AS mean_days, avg(daily_rate) AS mean_daily_rate
FROM (SELECT *, lag(driver_id) OVER (PARTITION BY vin ORDER BY start_date) AS previous_driver FROM assignment_history)
GROUP BY 1, 2
