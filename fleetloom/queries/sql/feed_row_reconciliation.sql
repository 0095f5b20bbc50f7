WITH counts(feed, rows_in, rows_clean) AS (
    SELECT 'telemetry', count(*), (SELECT count(*) FROM telemetry_clean) FROM telemetry
    UNION ALL SELECT 'vehicle_registry', count(*), (SELECT count(*) FROM registry_clean) FROM vehicle_registry
    UNION ALL SELECT 'vehicle_assignment', count(*), (SELECT count(*) FROM assignment_history) FROM vehicle_assignment
    UNION ALL SELECT 'fuel_transactions', count(*), (SELECT count(*) FROM fuel_clean) FROM fuel_transactions
    UNION ALL SELECT 'maintenance_schedules', count(*), (SELECT count(*) FROM maintenance_clean)
    FROM maintenance_schedules
    UNION ALL SELECT 'restricted_zones', count(*), (SELECT count(*) FROM zones_clean) FROM restricted_zones
)
SELECT feed, rows_in, rows_clean, count(corruption_reason) AS rows_quarantined,
       rows_in - rows_clean - rows_quarantined AS rows_merged
FROM counts LEFT JOIN all_rejects USING (feed) GROUP BY feed, rows_in, rows_clean
