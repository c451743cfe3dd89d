WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
phrases AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER in_order || ' ' || lead(word, 2) OVER in_order AS phrase
    FROM words WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
),
repeated AS (SELECT doc_id, place FROM phrases QUALIFY count(phrase) OVER (PARTITION BY doc_id, phrase) > 1),
covered AS (SELECT doc_id, count(DISTINCT place + shift) AS n FROM repeated, range(3) shifts(shift) GROUP BY doc_id),
measured AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(regexp_extract_all(body, '[A-Z]')) AS n_upper,
        len(regexp_extract_all(body, '[a-z]')) AS n_lower, len(regexp_extract_all(body, '[0-9]')) AS n_digits,
        len(lines) AS n_lines, len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words
    FROM split LEFT JOIN covered USING (doc_id)
),
judged AS (
    SELECT *, (n_words < 50)::BIGINT + 2 * (2 * n_repeat_words > n_words)::INT + 4 * (5 * n_symbols > n_words)::INT
        + 8 * (n_upper > n_lower AND 4 * n_upper > word_chars)::INT + 16 * (2 * n_digits > word_chars)::INT
        + 32 * (10 * n_dup_lines > 3 * n_lines)::INT + 64 * (word_chars < 3 * n_words)::INT
        + 128 * (word_chars > 12 * n_words)::INT AS failure_bits
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, failure_bits % 4 > 0 AS base_failed,
    failure_bits % 32 = 0 AND bit_count(failure_bits) <= 1 AS kept, failure_bits
FROM judged
