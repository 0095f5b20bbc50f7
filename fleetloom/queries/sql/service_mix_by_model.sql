SELECT model, year(service_day)::INT AS service_year, title AS service_type, count(DISTINCT (vin, service_day)) AS jobs,
       count(DISTINCT vin) AS vehicles,
       jobs / (SELECT count(*) FROM vehicle_models fleet WHERE fleet.model = m.model) AS jobs_per_vehicle
FROM maintenance_values JOIN vehicle_models m USING (vin)
WHERE known_title AND year(service_day) BETWEEN 2018 AND 2029 GROUP BY 1, 2, 3
