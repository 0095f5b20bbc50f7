SELECT line_id, raw.zone_name, reason AS corruption_reason
FROM zone_verdicts JOIN restricted_zones raw USING (line_id) WHERE reason <> ''
