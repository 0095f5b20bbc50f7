SELECT zone_name, count(DISTINCT (vin, moment)) FILTER (vin IS NOT NULL) AS readings, count(DISTINCT vin) AS vehicles,
       min(moment) AS first_seen, max(moment) AS last_seen
FROM zones_clean LEFT JOIN usable_readings ON lat BETWEEN min_lat AND max_lat AND long BETWEEN min_long AND max_long
GROUP BY zone_name
