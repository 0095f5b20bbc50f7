WITH steps AS (
    SELECT *, row_number() OVER track AS place, moment > lag(moment) OVER track + INTERVAL 900 SECOND AS after_pause,
           CASE WHEN lead(moment) OVER track <= moment + INTERVAL 900 SECOND
               THEN lead(moment) OVER track END AS next_moment
    FROM vehicle_positions WINDOW track AS (PARTITION BY vin ORDER BY moment)
), inside AS (
    SELECT *, place - row_number() OVER stay + count(*) FILTER (after_pause) OVER stay AS visit
    FROM steps JOIN zones_clean ON lat BETWEEN min_lat AND max_lat AND long BETWEEN min_long AND max_long
    WINDOW stay AS (PARTITION BY vin, zone_name ORDER BY moment)
)
SELECT vin, zone_name, min(moment) AS entered_at, max(moment) AS last_inside_at, count(*) AS readings,
       last(next_moment ORDER BY moment) AS left_at
FROM inside GROUP BY vin, zone_name, visit
