-- Every ordered pair of delivered terms that compete for a vehicle.
SELECT a.line_id, a.daily_rate, b.line_id AS rival_line, b.daily_rate AS rival_rate
FROM assignment_values a JOIN assignment_values b
  ON a.source_file = b.source_file AND a.vin = b.vin AND a.driver_id <> b.driver_id
 AND a.start_date < coalesce(b.end_date, 'infinity') AND b.start_date < coalesce(a.end_date, 'infinity')
WHERE a.daily_rate IS NOT NULL AND b.daily_rate IS NOT NULL
