WITH spans AS (
    SELECT driver_id, daily_rate::DECIMAL(12, 2) AS rate, start_date::DATE AS first_day,
           least(coalesce(end_date::DATE, DATE '2026-06-01'), suspended_on) - first_day AS length
    FROM assignment_history LEFT JOIN suspension_days USING (driver_id)
), days AS (
    SELECT driver_id, paid_date, count(*) AS assignments, sum(rate)::DECIMAL(20, 2) AS day_pay
    FROM (SELECT driver_id, rate, first_day + unnest(range(length))::INT AS paid_date FROM spans WHERE length < 3650)
    GROUP BY 1, 2
)
SELECT days.*, coalesce(daily_strikes, 0) AS strikes, day_pay * least(strikes, 20)::INT * 0.05 AS deduction
FROM days LEFT JOIN driver_running_strikes s ON s.driver_id = days.driver_id AND violation_date = paid_date
