SELECT line_id, upper(vin) AS vin,
       array_to_string([upper(left(word, 1)) || lower(word[2:]) FOR word IN string_split(model, ' ')], ' ') AS model,
       mfg_year, upper(left(fuel_type, 1)) || lower(fuel_type[2:]) AS fuel_type,
       round(kmpl::DECIMAL(30, 10), 2)::DOUBLE AS base_kmpl
FROM registry_verdicts WHERE reason = ''
