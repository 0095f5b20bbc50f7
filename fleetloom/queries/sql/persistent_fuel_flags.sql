WITH numbered AS (
    SELECT *, max(audit_date) OVER (PARTITION BY vin) AS newest,
           row_number() OVER (PARTITION BY vin ORDER BY audit_date) - row_number()
               OVER (PARTITION BY vin, status ORDER BY audit_date) AS streak
    FROM fuel_efficiency_audit
)
SELECT vin, min(audit_date) AS first_date, max(audit_date) AS last_date, model, count(*) AS flagged_days,
       min(km_per_liter)::DOUBLE AS worst_kmpl, max(audit_date) = max(newest) AS ongoing
FROM numbered WHERE status = 'FLAGGED' GROUP BY vin, model, streak HAVING count(*) >= 3
