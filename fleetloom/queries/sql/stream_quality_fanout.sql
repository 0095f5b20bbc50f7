SELECT date_trunc('hour', broker_time) AS broker_hour, coalesce(format_reason, 'OK') AS outcome, count(*) AS messages
FROM checked_rows WHERE origin = 'topic' GROUP BY 1, 2
