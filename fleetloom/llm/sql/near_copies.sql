WITH RECURSIVE texts AS MATERIALIZED (
    SELECT row_number() OVER () AS line, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), placed AS (
    SELECT line, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts
), shingles AS (
    SELECT DISTINCT line,
           string_agg(word, ' ') OVER (PARTITION BY line ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
               AS shingle
    FROM placed QUALIFY place + 5 <= n_words OR place = 0
), postings AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY line) AS size FROM shingles
), links AS MATERIALIZED (
    SELECT a.line AS source, b.line AS target
    FROM postings a JOIN postings b USING (shingle)
    GROUP BY a.line, b.line, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
), reached(line, from_id) AS (
    SELECT line, doc_id FROM texts
    UNION
    SELECT target, from_id FROM reached JOIN links ON line = source
), components AS (
    SELECT line, min(from_id) AS component_id FROM reached GROUP BY line
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, component_id, doc_id IS NOT DISTINCT FROM component_id AS kept
FROM texts JOIN components USING (line) LEFT JOIN (SELECT DISTINCT line, size FROM postings) USING (line)
