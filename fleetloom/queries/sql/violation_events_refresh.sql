WITH streamed AS (
    SELECT * FROM telemetry_verdicts new
    WHERE origin = 'topic' AND reason IS NULL
      AND NOT EXISTS (SELECT 1 FROM telemetry_clean old WHERE old.vin = new.vin AND old.event_timestamp = moment)
    QUALIFY row_number() OVER (
        PARTITION BY vin, moment ORDER BY speed DESC NULLS LAST, lat DESC NULLS LAST, long DESC NULLS LAST) = 1
), events AS (
    SELECT month, strike_flag, false AS added FROM violation_events
    UNION ALL
    SELECT strftime(moment, '%Y-%m'), coalesce(speed > 110 OR zone_name IS NOT NULL, false)::INT, true
    FROM streamed LEFT JOIN (SELECT * FROM zones_clean WHERE zone_name <> 'Zone_T')
      ON lat BETWEEN min_lat AND max_lat AND long BETWEEN min_long AND max_long
)
SELECT month, count(*) AS events, sum(strike_flag)::BIGINT AS strikes,
       count(*) FILTER (added) AS events_added, count(*) FILTER (added AND strike_flag = 1) AS strikes_added
FROM events
GROUP BY month
