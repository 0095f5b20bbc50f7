SELECT line_id, raw.transaction_id, raw.vin, reason AS corruption_reason
FROM fuel_verdicts JOIN fuel_transactions raw USING (line_id) WHERE reason IS NOT NULL
