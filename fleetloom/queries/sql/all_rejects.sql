SELECT 'telemetry' AS feed, corruption_reason FROM telemetry_quarantine
UNION ALL SELECT 'vehicle_registry', corruption_reason FROM registry_quarantine
UNION ALL SELECT 'vehicle_assignment', corruption_reason FROM assignment_quarantine
UNION ALL SELECT 'fuel_transactions', corruption_reason FROM fuel_quarantine
UNION ALL SELECT 'maintenance_schedules', corruption_reason FROM maintenance_quarantine
UNION ALL SELECT 'restricted_zones', corruption_reason FROM zones_quarantine
