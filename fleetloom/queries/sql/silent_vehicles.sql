SELECT vin, driver_id, last_seen, (DATE '2026-05-01' - last_seen::DATE)::INT AS days_silent
FROM assignment_history
LEFT JOIN (SELECT vin, max(moment) AS last_seen FROM usable_readings WHERE moment < '2026-05-01'
    GROUP BY vin) USING (vin)
WHERE start_date <= '2026-05-01' AND coalesce(end_date, 'infinity') > '2026-05-01'
    AND coalesce(last_seen < '2026-04-17', true)
