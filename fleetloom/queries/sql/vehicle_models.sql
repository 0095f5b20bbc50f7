SELECT vin, arg_min(model, line_id) AS model, arg_min(base_kmpl, line_id) AS base_kmpl FROM registry_clean GROUP BY vin
