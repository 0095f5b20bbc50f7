SELECT driver_id, violation_date AS suspended_on, month AS suspended_month, running_strikes AS strikes_at_suspension
FROM driver_running_strikes WHERE counted AND running_strikes >= 10
