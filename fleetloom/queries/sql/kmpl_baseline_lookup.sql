SELECT lower(model) AS model, lower(fuel_type) AS fuel_type, max(agreed_kmpl) AS baseline_kmpl,
       count(*) FILTER (own_kmpl = agreed_kmpl) AS agreeing, count(*) FILTER (own_kmpl <> agreed_kmpl) AS deviating,
       count(*) FILTER (own_kmpl IS NULL) AS missing
FROM registry_values WHERE model IS NOT NULL AND fuel_type IS NOT NULL GROUP BY 1, 2
