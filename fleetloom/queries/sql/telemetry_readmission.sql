WITH terms AS (
    SELECT *, true AS known_in_time FROM history_before_merge
    UNION ALL
    SELECT *, false FROM history_after_merge
), assigned AS (
    SELECT r.*, known_in_time
    FROM checked_rows r JOIN terms t ON t.vin = r.vin AND t.driver_id = upper(r.driver_id)
    WHERE origin = 'topic' AND format_reason IS NULL AND moment BETWEEN start_date AND coalesce(end_date, 'infinity')
)
SELECT vin, driver_id, speed, lat, long, moment AS event_timestamp
FROM assigned
QUALIFY NOT bool_or(known_in_time) OVER (PARTITION BY vin, moment) AND row_number() OVER (
    PARTITION BY vin, moment ORDER BY speed DESC NULLS LAST, lat DESC NULLS LAST, long DESC NULLS LAST, driver_id DESC
) = 1
