SELECT driver_id, paid_date, assignments, day_pay::DOUBLE AS day_pay, strikes, deduction::DOUBLE AS deduction,
       (day_pay - deduction)::DOUBLE AS net_pay
FROM paid_days
