SELECT line_id, raw.vin, reason AS corruption_reason
FROM registry_verdicts JOIN vehicle_registry raw USING (line_id) WHERE reason <> ''
