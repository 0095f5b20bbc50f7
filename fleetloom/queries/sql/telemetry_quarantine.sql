SELECT vin, driver_id, speed, lat, long, event_timestamp, reason AS corruption_reason
FROM telemetry_verdicts WHERE origin = 'landed' AND reason IS NOT NULL
