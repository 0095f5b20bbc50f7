WITH RECURSIVE fills AS (
    SELECT line_id, vin, fill_time, row_number() OVER (PARTITION BY vin ORDER BY fill_time, line_id) AS place
    FROM fuel_values WHERE vin IS NOT NULL AND fill_time IS NOT NULL
), walk AS (
    SELECT line_id, vin, fill_time, place, line_id AS last_line, fill_time AS last_time FROM fills WHERE place = 1
    UNION ALL
    SELECT f.line_id, f.vin, f.fill_time, f.place,
           CASE WHEN f.fill_time >= last_time + INTERVAL 1 HOUR THEN f.line_id ELSE last_line END,
           CASE WHEN f.fill_time >= last_time + INTERVAL 1 HOUR THEN f.fill_time ELSE last_time END
    FROM walk JOIN fills f ON f.vin = walk.vin AND f.place = walk.place + 1
)
SELECT line_id, vin, fill_time, last_line = line_id AS accepted, nullif(last_line, line_id) AS blocked_by FROM walk
