WITH cells AS (
    SELECT 'vehicle_registry' AS feed, * FROM vehicle_registry
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (line_id, source_file))))
    UNION ALL SELECT 'vehicle_assignment', * FROM vehicle_assignment
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (line_id, source_file))))
    UNION ALL SELECT 'fuel_transactions', * FROM fuel_transactions
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (line_id, source_file))))
    UNION ALL SELECT 'maintenance_schedules', * FROM maintenance_schedules
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (line_id, source_file))))
)
SELECT feed, source_file, column_name, count(*) AS total_rows, count(*) FILTER (value IS NULL) AS null_values,
       count(*) FILTER (marker) AS marker_values,
       count(*) FILTER (NOT marker AND (value LIKE ' %' OR value LIKE '% ')) AS padded_values,
       count(DISTINCT trim(value, ' ')) FILTER (NOT marker) AS distinct_values, max(length(value))::INT AS max_length
FROM (SELECT *, lower(trim(value, ' ')) IN ('', 'null', 'n/a', 'none', 'nan') AS marker FROM cells) GROUP BY 1, 2, 3
