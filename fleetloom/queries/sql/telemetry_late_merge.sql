WITH moments AS (
    SELECT vin, moment, bool_or(origin = 'landed') AS was_stored, bool_or(origin = 'topic') AS arrived
    FROM checked_rows WHERE regexp_full_match(vin, '[A-Z0-9]{8}') AND moment IS NOT NULL GROUP BY vin, moment
)
SELECT strftime(moment, '%Y-%m') AS month, count(*) FILTER (was_stored) AS stored_before,
       count(*) FILTER (arrived) AS incoming,
       count(*) FILTER (NOT was_stored) AS added, count(*) AS stored_after
FROM moments GROUP BY 1
