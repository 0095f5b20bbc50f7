SELECT model, strftime(audit_date, '%Y-%m') AS month, count(*) AS audited_days,
       count(*) FILTER (status = 'FLAGGED') AS flagged_days,
       count(DISTINCT vin) AS vehicles, count(DISTINCT vin) FILTER (status = 'FLAGGED') AS flagged_vehicles,
       flagged_days / audited_days AS flagged_share, median(km_per_liter::DOUBLE) AS median_kmpl
FROM fuel_efficiency_audit GROUP BY 1, 2
