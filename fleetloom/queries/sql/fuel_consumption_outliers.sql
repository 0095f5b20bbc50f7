SELECT line_id, vin, fill_time, distance_km / fuel_liters AS km_per_liter,
       median(km_per_liter) OVER (PARTITION BY vin) AS usual_kmpl,
       fuel_liters - distance_km / usual_kmpl AS excess_liters
FROM refuel_legs WHERE distance_km > 0 AND distance_km <= 5000 AND fuel_liters BETWEEN 1 AND 1000
QUALIFY count(*) OVER (PARTITION BY vin) >= 5 AND km_per_liter < 0.7 * usual_kmpl
