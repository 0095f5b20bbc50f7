SELECT DISTINCT vin, service_day FROM maintenance_values
WHERE regexp_full_match(vin, '[A-Z0-9]{8}') AND service_day IS NOT NULL
