-- Landed rows and decoded messages alike, with their reading time and the first format rule they break.
WITH both_sources AS (
    SELECT 'landed' AS origin, * FROM telemetry
    UNION ALL BY NAME
    SELECT 'topic' AS origin, decoded.*, make_timestamp(epoch_us(broker_time)) AS broker_time
    FROM telemetry_stream_ingest decoded JOIN telemetry_messages USING (log_partition, log_offset)
), split AS (
    SELECT * REPLACE (upper(trim(vin, ' ')) AS vin), regexp_extract(
        trim(event_timestamp, ' '),
        '^(\d{4}-\d\d-\d\d)(?:[ T]((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)(?:Z|([+-])(\d\d):([0-5]\d))?)?$',
        ['day', 'clock', 'sign', 'hours', 'minutes']) AS part
    FROM both_sources
), timed AS (
    SELECT * EXCLUDE (part), CASE WHEN part.day NOT LIKE '0000%' THEN
        try_cast(trim(part.day || ' ' || part.clock) AS TIMESTAMP) - to_minutes(coalesce(
            try_cast(part.sign || part.hours AS INT) * 60 + try_cast(part.sign || part.minutes AS INT),
            0)) END AS moment
    FROM split
)
SELECT *, CASE
    WHEN vin IS NULL THEN 'VIN_NULL'
    WHEN NOT regexp_full_match(vin, '[A-Z0-9]{8}') THEN 'VIN_INVALID'
    WHEN driver_id IS NULL THEN 'DRIVER_NULL'
    WHEN NOT regexp_full_match(upper(driver_id), 'DRV_[0-9]+') THEN 'DRIVER_INVALID'
    WHEN moment IS NULL THEN 'TIMESTAMP_INVALID'
    WHEN speed NOT BETWEEN 0 AND 200 THEN 'SPEED_INVALID'
    WHEN lat NOT BETWEEN -90 AND 90 THEN 'LAT_INVALID'
    WHEN long NOT BETWEEN -180 AND 180 THEN 'LONG_INVALID'
END AS format_reason
FROM timed
