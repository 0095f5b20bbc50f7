WITH tidied AS (
    SELECT line_id, source_file,
           CASE WHEN lower(trim(COLUMNS(* EXCLUDE (line_id, source_file)), ' '))
                     NOT IN ('', 'null', 'n/a', 'none', 'nan')
                THEN trim(COLUMNS(* EXCLUDE (line_id, source_file)), ' ') END
    FROM vehicle_assignment
), numbers AS (
    SELECT *, try_cast(regexp_extract(start_timestamp, '^([+-]?[0-9]+)(\.|$)', 1) AS BIGINT) AS start_seconds,
           try_cast(regexp_extract(end_timestamp, '^([+-]?[0-9]+)(\.|$)', 1) AS BIGINT) AS end_seconds,
           regexp_extract(replace(daily_rate, ',', '.'),
               '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AS rate_text
    FROM tidied
)
SELECT line_id, source_file, upper(vin) AS vin, driver_id, region,
       CASE WHEN start_seconds BETWEEN -62135596800 AND 253402300799
           THEN make_timestamp(start_seconds * 1000000) END AS start_date,
       CASE WHEN end_seconds BETWEEN -62135596800 AND 253402300799
           THEN make_timestamp(end_seconds * 1000000) END AS end_date,
       round(try_cast(rate_text AS DECIMAL(38, 12)), 2)::DOUBLE AS daily_rate
FROM numbers
