-- Registry rows with their values read, and the fuel economy that their model and fuel type agree on.
WITH trimmed AS (
    SELECT line_id, source_file,
           CASE WHEN lower(trim(COLUMNS('^(vin|model|fuel_type)$'), ' ')) NOT IN ('', 'null', 'n/a', 'nan')
                THEN trim(COLUMNS('^(vin|model|fuel_type)$'), ' ') END,
           try_cast(regexp_replace(base_kmpl, '[^0-9.]', '', 'g') AS DOUBLE) AS own_kmpl,
           CASE WHEN regexp_full_match(trim(mfg_year, ' '), '[+-]?[0-9]+')
               THEN try_cast(mfg_year AS INT) END AS mfg_year
    FROM vehicle_registry
), winners AS (
    SELECT lower(model) AS model_key, lower(fuel_type) AS fuel_key, own_kmpl AS agreed_kmpl
    FROM trimmed WHERE own_kmpl IS NOT NULL GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY model_key, fuel_key ORDER BY count(*) DESC, agreed_kmpl DESC) = 1
)
SELECT trimmed.*, agreed_kmpl, coalesce(agreed_kmpl, own_kmpl) AS kmpl
FROM trimmed LEFT JOIN winners ON lower(model) = model_key AND lower(fuel_type) = fuel_key
