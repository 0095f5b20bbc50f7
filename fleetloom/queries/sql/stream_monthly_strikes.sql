SELECT driver_id, strftime(event_timestamp, '%Y-%m') AS month, count(*) AS strike_count,
       count(*) FILTER (speeding) AS speed_violations,
       count(zone_name) AS zone_violations, max(event_timestamp) AS last_strike_at
FROM stream_violation_alerts GROUP BY 1, 2
