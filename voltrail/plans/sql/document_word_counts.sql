WITH occurrences AS (
    SELECT doc_id, lang, unnest(regexp_extract_all(lower(replace(text, 'İ', 'i' || chr(775))), '[a-z0-9_]+')) AS word
    FROM documents
)
SELECT lang, word, count(*) AS n, count(DISTINCT doc_id) AS n_documents FROM occurrences GROUP BY ALL
