-- Every delivered term with the reason, if any, for which it doesn't enter the history.
WITH validated AS (
    SELECT *, coalesce(nullif(concat_ws(' | ',
        CASE WHEN vin IS NULL OR length(vin) <> 8 THEN 'Invalid VIN' END,
        CASE WHEN driver_id IS NULL OR NOT regexp_full_match(driver_id, 'DRV_[0-9]{4,}') THEN 'Invalid Driver ID' END,
        CASE WHEN start_date IS NULL OR start_date < '2000-01-01' THEN 'Invalid Start Time' END,
        CASE WHEN daily_rate IS NULL OR daily_rate NOT BETWEEN 300 AND 100000 THEN 'Rate Out of Range' END
    ), ''), CASE WHEN vin NOT IN (SELECT vin FROM registry_clean)
        THEN 'VIN Not Found in Vehicle Registry' END) AS early_reason
    FROM assignment_values
), losers AS (
    SELECT line_id FROM assignment_rivals
    WHERE rival_rate > daily_rate AND rival_line IN (SELECT line_id FROM validated WHERE early_reason IS NULL)
)
SELECT * EXCLUDE (early_reason), coalesce(early_reason, CASE
    WHEN bool_or(early_reason IS NULL AND line_id IN (SELECT line_id FROM losers))
        OVER (PARTITION BY source_file, vin, driver_id, start_date)
    THEN 'Duplicate VIN Interval – Lower Rate Driver Rejected' END) AS reason
FROM validated
