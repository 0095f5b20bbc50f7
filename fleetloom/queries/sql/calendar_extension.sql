SELECT strftime(midnight, '%Y%m%d')::BIGINT AS date_key, midnight::DATE AS full_date,
       isodow(midnight) >= 6 AS is_weekend,
       strftime(midnight, '%m-%d') IN ('01-26', '08-15', '10-02', '12-25') AS is_holiday
FROM generate_series(TIMESTAMP '2018-01-01', TIMESTAMP '2029-12-31', INTERVAL 1 DAY) days(midnight)
WHERE midnight::DATE NOT IN (SELECT full_date FROM dim_date)
