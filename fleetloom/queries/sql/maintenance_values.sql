WITH tidied AS (
    SELECT line_id, source_file,
           CASE WHEN lower(trim(COLUMNS(* EXCLUDE (line_id, source_file)), ' ')) NOT IN ('', 'null', 'n/a', 'none',
               'nan')
                THEN trim(COLUMNS(* EXCLUDE (line_id, source_file)), ' ') END
    FROM maintenance_schedules
)
SELECT line_id, source_file, upper(vin) AS vin,
       CASE WHEN service_date NOT LIKE '0000%'
           THEN try_cast(regexp_extract(service_date, '^\d{4}-\d\d-\d\d') AS DATE) END AS service_day,
       upper(regexp_replace(trim(regexp_replace(service_type, '[^A-Za-z0-9 ]', '', 'g'), ' '), ' +', '_',
           'g')) AS title,
       title IN ('ENGINE_OVERHAUL', 'TIRE_ROTATION', 'OIL_CHANGE', 'BRAKE_INSPECTION', 'TRANSMISSION_SERVICE',
                 'BATTERY_REPLACEMENT', 'AIR_FILTER_REPLACEMENT', 'COOLANT_FLUSH', 'WHEEL_ALIGNMENT',
                 'FULL_VEHICLE_INSPECTION',
                 'EXHAUST_SYSTEM_CHECK', 'FUEL_SYSTEM_CLEANING', 'SUSPENSION_CHECK', 'AC_SERVICE',
                 'ELECTRICAL_SYSTEM_AUDIT') AS known_title
FROM tidied
