SELECT 'registry_clean' AS table_name, count(*) AS row_count FROM registry_clean
UNION ALL SELECT 'maintenance_clean', count(*) FROM maintenance_clean
UNION ALL SELECT 'fuel_clean', count(*) FROM fuel_clean
UNION ALL SELECT 'fuel_efficiency_audit', count(*) FROM fuel_efficiency_audit
UNION ALL SELECT 'registry_quarantine', count(*) FROM registry_quarantine
UNION ALL SELECT 'maintenance_quarantine', count(*) FROM maintenance_quarantine
UNION ALL SELECT 'fuel_quarantine', count(*) FROM fuel_quarantine
