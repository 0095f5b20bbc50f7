WITH legs AS (
    SELECT vin, moment, (epoch_us(moment) - epoch_us(lag(moment) OVER track)) / 1e6 AS seconds,
           2 * 6371 * asin(sqrt(least(1, pow(sin(radians(lat - lag(lat) OVER track) / 2), 2)
               + cos(radians(lat)) * cos(radians(lag(lat) OVER track))
               * pow(sin(radians(long - lag(long) OVER track) / 2), 2)))) AS km
    FROM vehicle_positions WINDOW track AS (PARTITION BY vin ORDER BY moment)
)
SELECT vin, moment::DATE AS drive_date, count(*) AS positions, count(*) FILTER (seconds <= 900 AND jump) AS jumps,
       coalesce(sum(km) FILTER (seconds <= 900 AND NOT jump), 0) AS distance_km
FROM (SELECT *, km > 1 AND km / seconds * 3600 > 200 AS jump FROM legs) GROUP BY 1, 2
