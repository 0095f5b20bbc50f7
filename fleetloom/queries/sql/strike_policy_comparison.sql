WITH days AS (
    SELECT driver_id, violation_date, count(*) AS a, count(DISTINCT (vin, event_timestamp)) AS b,
           sum(count(*)) OVER so_far AS running_a, sum(count(DISTINCT (vin, event_timestamp))) OVER so_far AS running_b
    FROM violation_events WHERE strike_flag = 1 GROUP BY driver_id, month, violation_date
    WINDOW so_far AS (PARTITION BY driver_id, month ORDER BY violation_date)
)
SELECT driver_id, min(violation_date) FILTER (running_a >= 10) AS suspended_on_a,
       min(violation_date) FILTER (running_b >= 10) AS suspended_on_b,
       sum(a)::BIGINT AS strikes_a, sum(b)::BIGINT AS strikes_b,
       CASE WHEN suspended_on_b IS NULL THEN 'CLEARED' WHEN suspended_on_b > suspended_on_a THEN 'LATER'
           ELSE 'SAME' END AS effect
FROM days GROUP BY driver_id HAVING suspended_on_a IS NOT NULL
