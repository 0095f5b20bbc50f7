SELECT *, coalesce(format_reason, CASE WHEN NOT EXISTS (
    SELECT 1 FROM assignment_history h
    WHERE h.vin = r.vin AND h.driver_id = upper(r.driver_id) AND moment BETWEEN start_date
        AND coalesce(end_date, 'infinity')
) THEN 'ASSIGNMENT_NOT_FOUND' END) AS reason
FROM checked_rows r
