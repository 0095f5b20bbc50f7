WITH driving AS (
    SELECT violation_date AS kpi_date, count(DISTINCT (vin, event_timestamp)) AS readings,
           count(DISTINCT vin) AS vehicles,
           count(DISTINCT upper(driver_id)) AS drivers,
           count(DISTINCT (vin, event_timestamp)) FILTER (speed_violation_flag = 1) AS speeding_readings,
           count(DISTINCT (vin, event_timestamp)) FILTER (zone_violation_flag = 1) AS zone_readings,
           sum(strike_flag)::BIGINT AS strikes
    FROM violation_events GROUP BY 1
), audits AS (
    SELECT audit_date AS kpi_date, count(*) AS audited_vehicles,
           count(*) FILTER (status = 'FLAGGED') AS flagged_vehicles
    FROM fuel_efficiency_audit GROUP BY 1
)
SELECT kpi_date, coalesce(COLUMNS(* EXCLUDE (kpi_date)), 0)
FROM (SELECT * FROM driving FULL JOIN audits USING (kpi_date))
