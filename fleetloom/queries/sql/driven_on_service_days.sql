SELECT r.vin, service_day AS service_date, count(DISTINCT moment) AS moving_readings, min(moment) AS first_moving,
       max(moment) AS last_moving
FROM usable_readings r JOIN workshop_visits v ON r.vin = v.vin AND moment::DATE = service_day
WHERE speed BETWEEN 1 AND 200 GROUP BY 1, 2
