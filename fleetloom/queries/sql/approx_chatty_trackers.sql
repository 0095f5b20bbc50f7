SELECT upper(trim(vin, ' ')) AS vin, count(*) AS estimated_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM telemetry WHERE trim(vin, ' ') <> '' GROUP BY 1 QUALIFY estimated_rows * 1000 > total_rows
