SELECT driver_id, vin, suspended_on, count(*) AS readings, count(DISTINCT event_date) AS days_driven,
       min(event_timestamp) AS first_seen, max(event_timestamp) AS last_seen
FROM telemetry_clean JOIN suspension_days USING (driver_id) WHERE event_timestamp::DATE > suspended_on GROUP BY 1, 2, 3
