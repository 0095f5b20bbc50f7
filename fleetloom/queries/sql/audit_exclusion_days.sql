SELECT DISTINCT vin, service_date AS exc_date, 'SERVICE' AS reason, true AS applied_by_audit FROM maintenance_clean
UNION ALL
SELECT 'ALL', full_date, CASE WHEN is_holiday THEN 'HOLIDAY' ELSE 'WEEKEND' END,
       full_date NOT IN (SELECT service_date FROM maintenance_clean)
FROM dim_date WHERE is_holiday OR is_weekend
