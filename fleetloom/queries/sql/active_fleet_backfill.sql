SELECT midnight::DATE AS snapshot_date, model, count(DISTINCT vin) AS no_of_active_vehicles
FROM assignment_history JOIN vehicle_models USING (vin)
JOIN generate_series(TIMESTAMP '2025-01-01', TIMESTAMP '2026-05-31', INTERVAL 1 DAY) days(midnight)
  ON start_date <= midnight AND midnight < coalesce(end_date, 'infinity')
GROUP BY 1, 2
