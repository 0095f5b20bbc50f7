SELECT log_partition, broker_time::DATE AS broker_date, count(*) AS messages,
       count(*) FILTER (delay IS NULL) AS unreadable,
       count(*) FILTER (delay < 0) AS ahead, count(*) FILTER (delay BETWEEN 0 AND 600) AS on_time,
       count(*) FILTER (delay > 600 AND delay <= 86400) AS late, count(*) FILTER (delay > 86400) AS very_late,
       max(log_offset) AS last_offset
FROM (SELECT *, (epoch_us(broker_time) - epoch_us(moment)) / 1e6 AS delay FROM checked_rows WHERE origin = 'topic')
GROUP BY 1, 2
