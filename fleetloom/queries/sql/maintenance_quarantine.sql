SELECT line_id, raw.vin, service_date, service_type, reason AS corruption_reason
FROM maintenance_verdicts JOIN maintenance_schedules raw USING (line_id) WHERE reason <> ''
