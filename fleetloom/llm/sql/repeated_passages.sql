WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS line, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS MATERIALIZED (
    SELECT line, doc_id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts
), windows AS (
    SELECT line, doc_id, place AS start,
           string_agg(word, ' ') OVER (PARTITION BY line ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
               AS passage
    FROM placed QUALIFY place + 50 <= n_words
), repeated AS (
    SELECT line, start FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)
), removed AS (
    SELECT DISTINCT line, unnest(range(start, start + 50)) AS place FROM repeated
), kept AS (
    SELECT line, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS rest
    FROM placed ANTI JOIN removed USING (line, place)
    GROUP BY line
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(rest, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (line)
