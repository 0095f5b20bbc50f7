SELECT 'registry_clean' AS table_name, count(*) AS row_count FROM registry_clean
UNION ALL SELECT 'assignment_history', count(*) FROM assignment_history
UNION ALL SELECT 'zones_clean', count(*) FROM zones_clean
UNION ALL SELECT 'telemetry_clean', count(*) FROM telemetry_clean
UNION ALL SELECT 'violation_events', count(*) FROM violation_events
UNION ALL SELECT 'driver_safety_status', count(*) FROM driver_safety_status
UNION ALL SELECT 'asset_history', count(*) FROM asset_history
UNION ALL SELECT 'active_fleet_snapshot', count(*) FROM active_fleet_snapshot
UNION ALL SELECT 'driver_monthly_reports', count(*) FROM driver_monthly_reports
