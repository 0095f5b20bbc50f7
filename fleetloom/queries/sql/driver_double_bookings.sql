WITH terms AS (
    SELECT driver_id, start_date, coalesce(end_date, TIMESTAMP '2026-06-01') AS until FROM assignment_history
    WHERE until > start_date
), moments AS (
    SELECT driver_id, start_date AS moment FROM terms UNION SELECT driver_id, until FROM terms
), levels AS (
    SELECT driver_id, moment, lead(moment) OVER (PARTITION BY driver_id ORDER BY moment) AS next_moment,
           (SELECT count(*) FROM terms t
               WHERE t.driver_id = m.driver_id AND start_date <= moment AND moment < until) AS held
    FROM moments m
), periods AS (
    SELECT *, count(*) FILTER (held < 2) OVER (PARTITION BY driver_id ORDER BY moment) AS period FROM levels
)
SELECT driver_id, min(moment) AS booked_from, max(next_moment) AS booked_until, max(held)::INT AS peak_vehicles
FROM periods WHERE held >= 2 GROUP BY driver_id, period
