SELECT driver_id, vin, event_timestamp, event_timestamp::DATE AS violation_date, month, speed, lat, long,
       coalesce(speed > 110, false)::INT AS speed_violation_flag, (zone_name IS NOT NULL)::INT AS zone_violation_flag,
       greatest(speed_violation_flag, zone_violation_flag) AS strike_flag, zone_name
FROM telemetry_clean LEFT JOIN (SELECT * FROM zones_clean WHERE zone_name <> 'Zone_T')
  ON lat BETWEEN min_lat AND max_lat AND long BETWEEN min_long AND max_long
