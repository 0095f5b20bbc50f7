WITH tidied AS (
    SELECT line_id, source_file,
           CASE WHEN lower(trim(COLUMNS(* EXCLUDE (line_id, source_file)), ' ')) NOT IN ('', 'null', 'n/a', 'none',
               'nan')
                THEN trim(COLUMNS(* EXCLUDE (line_id, source_file)), ' ') END
    FROM fuel_transactions
), texts AS (
    SELECT *, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$' AS number_form,
           replace(regexp_replace("timestamp", '(Z|[+-]\d\d:\d\d)$', ''), 'T', ' ') AS time_text
    FROM tidied
)
SELECT line_id, source_file, transaction_id, upper(vin) AS vin,
       round(try_cast(regexp_extract(replace(fuel_liters, ',', '.'), number_form) AS DECIMAL(38, 12)),
           2)::DOUBLE AS fuel_liters,
       try_cast(regexp_extract(odometer_reading, number_form) AS DOUBLE) AS odometer_reading,
       CASE WHEN time_text LIKE '0000-%' THEN NULL
            WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                THEN try_cast(time_text AS TIMESTAMP)
            WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\d') THEN try_cast(time_text AS TIMESTAMP) + INTERVAL 7 HOUR
            WHEN regexp_full_match(time_text, '\d{10}') THEN make_timestamp(time_text::BIGINT * 1000000)
            WHEN regexp_full_match(time_text, '\d{13}') THEN make_timestamp(time_text::BIGINT * 1000) END AS fill_time
FROM texts
