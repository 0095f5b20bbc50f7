WITH days AS (
    SELECT driver_id, violation_date, month, sum(strike_flag)::BIGINT AS daily_strikes,
           sum(speed_violation_flag)::BIGINT AS speed_violations, sum(zone_violation_flag)::BIGINT AS zone_violations,
           (sum(sum(strike_flag))
               OVER (PARTITION BY driver_id, month ORDER BY violation_date))::BIGINT AS running_strikes
    FROM violation_events GROUP BY 1, 2, 3
)
SELECT *, NOT EXISTS (
    SELECT 1 FROM days earlier
    WHERE earlier.driver_id = days.driver_id AND earlier.violation_date < days.violation_date
        AND earlier.running_strikes >= 10
) AS counted
FROM days
