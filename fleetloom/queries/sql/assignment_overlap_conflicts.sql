SELECT line_id, vin, driver_id, a.daily_rate, count(*) AS rivals, max(rival_rate) AS best_rival_rate,
       max(rival_rate) > a.daily_rate AS loses
FROM assignment_values a JOIN assignment_rivals USING (line_id) GROUP BY line_id, vin, driver_id, a.daily_rate
