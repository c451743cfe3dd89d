WITH split AS (SELECT doc_id, source, string_split(text, chr(10)) AS lines FROM documents),
lines AS (SELECT doc_id, source, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM split),
judged AS (
    SELECT doc_id, line, line_no,
        regexp_matches(line, '[^\x20\x09-\x0D]') AND count(DISTINCT source) OVER (PARTITION BY line) >= 10 AS removed
    FROM lines
)
SELECT doc_id,
    if(count(line) > 0, coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT removed), ''), NULL) AS text,
    count(line) AS n_lines, count(line) FILTER (removed) AS n_removed
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
