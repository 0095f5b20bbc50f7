WITH remaining AS (
    SELECT * FROM maintenance_values
    QUALIFY row_number() OVER (PARTITION BY source_file, vin, service_day, title ORDER BY line_id) = 1
)
SELECT *, concat_ws(' | ',
    CASE WHEN vin IS NULL OR NOT regexp_full_match(vin, '[A-Z0-9]{8}') OR vin = '00000000' THEN 'Invalid VIN' END,
    CASE WHEN service_day IS NULL OR year(service_day) NOT BETWEEN 2018 AND 2029 THEN 'Invalid Service Date' END,
    CASE WHEN title IS NULL OR NOT known_title OR title = 'AC_SERVICE' THEN 'Invalid Service Type' END,
    CASE WHEN count(*) OVER (PARTITION BY source_file, vin, year(service_day)) > 12 THEN 'Exceeds 12 services/year' END
) AS reason
FROM remaining
