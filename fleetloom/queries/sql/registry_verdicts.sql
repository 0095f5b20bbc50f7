SELECT *, CASE WHEN row_number() OVER (PARTITION BY vin ORDER BY line_id) > 1 THEN 'Duplicate VIN in file'
           ELSE concat_ws(' | ',
    CASE WHEN vin IS NULL THEN 'VIN missing' END,
    CASE WHEN length(vin) <> 8 THEN 'VIN length error' END,
    CASE WHEN model IS NULL THEN 'Model missing' END,
    CASE WHEN kmpl IS NULL THEN 'KMPL not found in history/file' END,
    CASE WHEN mfg_year IS NULL OR mfg_year NOT BETWEEN 2000 AND 2026 THEN 'Year range error' END,
    CASE WHEN kmpl <= 0 OR kmpl > 50 THEN 'Invalid KMPL range' END,
    CASE WHEN lower(fuel_type) NOT IN ('petrol', 'diesel', 'electric', 'hybrid') THEN 'Unsupported Fuel Type' END,
    CASE WHEN regexp_full_match(model, '[0-9]+') THEN 'Model is numeric' END,
    CASE WHEN strlen(model) <> length(model) THEN 'Model contains non-ASCII characters' END,
    CASE WHEN lower(model) IN ('unknown', 'model ' || repeat('x', 20)) OR length(model) > 50
        THEN 'Model invalid or too long' END,
    CASE WHEN vin = repeat(left(vin, 1), 8) THEN 'VIN all same characters' END,
    CASE WHEN NOT (regexp_matches(vin, '[A-Z]') AND regexp_matches(vin, '[0-9]'))
        THEN 'VIN must contain both letters and numbers' END
) END AS reason
FROM registry_values
