WITH legs AS (
    SELECT vin, lag(moment) OVER track AS leg_start, moment AS leg_end, lat, long,
           lag(lat) OVER track AS from_lat, lag(long) OVER track AS from_long
    FROM vehicle_positions WINDOW track AS (PARTITION BY vin ORDER BY moment)
), measured AS (
    SELECT *, (epoch_us(leg_end) - epoch_us(leg_start)) / 1e6 AS seconds,
           nullif(lat - from_lat, 0) AS north, nullif(long - from_long, 0) AS east,
           2 * 6371 * asin(sqrt(least(1, pow(sin(radians(lat - from_lat) / 2), 2)
               + cos(radians(lat)) * cos(radians(from_lat)) * pow(sin(radians(long - from_long) / 2), 2)))) AS km
    FROM legs
), met AS (
    SELECT *, (min_lat - from_lat) / north AS at_south, (max_lat - from_lat) / north AS at_north,
           (min_long - from_long) / east AS at_west, (max_long - from_long) / east AS at_east
    FROM measured JOIN zones_clean
      ON least(lat, from_lat) <= max_lat AND min_lat <= greatest(lat, from_lat)
     AND least(long, from_long) <= max_long AND min_long <= greatest(long, from_long)
    WHERE seconds <= 900 AND NOT (km > 1 AND km / seconds * 3600 > 200) AND abs(long - from_long) <= 180
      AND NOT (lat BETWEEN min_lat AND max_lat AND long BETWEEN min_long AND max_long)
      AND NOT (from_lat BETWEEN min_lat AND max_lat AND from_long BETWEEN min_long AND max_long)
)
SELECT vin, zone_name, leg_start, leg_end,
       (least(1, greatest(at_south, at_north), greatest(at_west, at_east))
           - greatest(0, least(at_south, at_north), least(at_west, at_east))) * seconds AS seconds_inside
FROM met WHERE seconds_inside > 0.001
