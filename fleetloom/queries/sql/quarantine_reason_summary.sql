SELECT feed, rule, count(*) AS rejected_rows, count(*) FILTER (rule = corruption_reason) AS sole_reason_rows,
       count(*) / (SELECT count(*) FROM all_rejects every WHERE every.feed = named.feed) AS share_of_rejects
FROM (SELECT *, unnest(string_split(corruption_reason, ' | ')) AS rule FROM all_rejects) named GROUP BY feed, rule
