SELECT line_id, vin, driver_id, reason AS corruption_reason
FROM vehicle_assignment JOIN (
    SELECT line_id, reason FROM assignment_checks WHERE reason IS NOT NULL
    UNION ALL
    SELECT line_id, 'End Date before Start after SCD2 alignment' FROM assignment_chains WHERE end_date <= start_date
) USING (line_id)
