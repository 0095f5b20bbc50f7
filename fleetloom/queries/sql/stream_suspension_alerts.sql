WITH running AS (
    SELECT driver_id, event_timestamp AS suspended_at, strftime(event_timestamp, '%Y-%m') AS suspended_month,
           count(*) OVER (PARTITION BY driver_id, suspended_month ORDER BY event_timestamp) AS strikes_at_suspension
    FROM stream_violation_alerts
)
SELECT * FROM running WHERE strikes_at_suspension >= 10
QUALIFY row_number() OVER (PARTITION BY driver_id ORDER BY suspended_at) = 1
