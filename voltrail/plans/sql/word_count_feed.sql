SELECT word, count(*) AS n FROM (SELECT unnest(tokens) AS word FROM line_tokens) GROUP BY word
