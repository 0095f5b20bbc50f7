WITH mentions AS (
    SELECT 'telemetry' AS feed, upper(trim(vin, ' ')) AS vin FROM telemetry
    UNION ALL SELECT 'assignment', upper(trim(vin, ' ')) FROM vehicle_assignment
    UNION ALL SELECT 'fuel', upper(trim(vin, ' ')) FROM fuel_transactions
    UNION ALL SELECT 'maintenance', upper(trim(vin, ' ')) FROM maintenance_schedules
)
SELECT vin, count(*) FILTER (feed = 'telemetry') AS telemetry_rows,
       count(*) FILTER (feed = 'assignment') AS assignment_rows,
       count(*) FILTER (feed = 'fuel') AS fuel_rows, count(*) FILTER (feed = 'maintenance') AS maintenance_rows,
       count(DISTINCT feed)::INT AS feeds
FROM mentions
WHERE regexp_full_match(vin, '[A-Z0-9]{8}')
    AND NOT EXISTS (SELECT 1 FROM vehicle_registry r WHERE upper(trim(r.vin, ' ')) = mentions.vin)
GROUP BY vin
