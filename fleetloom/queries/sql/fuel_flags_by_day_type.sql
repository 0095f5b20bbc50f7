SELECT strftime(audit_date, '%Y-%m') AS month,
       CASE WHEN is_holiday THEN 'HOLIDAY' WHEN is_weekend THEN 'WEEKEND' ELSE 'WORKDAY' END AS day_type,
       count(*) AS audited_days,
       count(*) FILTER (status = 'FLAGGED') AS flagged_days,
       flagged_days / audited_days AS flagged_share
FROM fuel_efficiency_audit JOIN dim_date USING (date_key)
GROUP BY 1, 2
