SELECT coalesce(model, 'UNREGISTERED') AS model, strftime(moment, '%Y-%m') AS month, count(*) AS readings,
       list_sort(list(speed))[(count(*) * 50 + 99) // 100] AS p50,
       list_sort(list(speed))[(count(*) * 85 + 99) // 100] AS p85,
       list_sort(list(speed))[(count(*) * 99 + 99) // 100] AS p99
FROM usable_readings LEFT JOIN vehicle_models USING (vin) WHERE speed BETWEEN 1 AND 200 GROUP BY 1, 2
