WITH past AS (
    SELECT *, service_day - lag(service_day) OVER (PARTITION BY vin ORDER BY service_day) AS gap
    FROM workshop_visits WHERE service_day < '2026-06-01'
), fills AS (
    SELECT DISTINCT vin, fill_time, fuel_liters FROM fuel_values
    WHERE fuel_liters BETWEEN 1 AND 1000 AND fill_time < '2026-06-01'
), vehicles AS (
    SELECT vin, count(past.service_day) AS past_visits, max(past.service_day) AS last_service,
           min(service_day) FILTER (service_day >= '2026-06-01') AS next_service, avg(gap) AS mean_interval_days
    FROM workshop_visits LEFT JOIN past USING (vin, service_day) GROUP BY vin
)
SELECT *, CASE WHEN last_service IS NOT NULL THEN (
    SELECT coalesce(sum(fuel_liters::DECIMAL(18, 2)), 0)::DOUBLE FROM fills
    WHERE fills.vin = vehicles.vin AND fill_time::DATE > last_service
) END AS liters_since_service
FROM vehicles
