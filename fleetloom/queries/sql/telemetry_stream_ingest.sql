WITH objects AS (
    SELECT *, CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload END END AS body
    FROM telemetry_messages
)
SELECT log_partition, log_offset, body ->> '$.vin' AS vin, body ->> '$.driver_id' AS driver_id,
       CASE WHEN json_type(body, '$.speed') IN ('BIGINT', 'UBIGINT')
           THEN try_cast(body ->> '$.speed' AS INT) END AS speed,
       CASE WHEN json_type(body, '$.lat') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (body ->> '$.lat')::DOUBLE END AS lat,
       CASE WHEN json_type(body, '$.long') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
           THEN (body ->> '$.long')::DOUBLE END AS long,
       body ->> '$.event_timestamp' AS event_timestamp
FROM objects
