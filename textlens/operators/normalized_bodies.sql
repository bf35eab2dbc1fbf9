-- The rows of a relation with `text_normalized` in place of `body`.
WITH unstemmed AS MATERIALIZED (SELECT row_number() OVER () AS text_id, * FROM $tokens_to_stem($input)),
joined AS (
    SELECT text_id, string_agg(stem, ' ' ORDER BY position) AS stems
    FROM (SELECT text_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS position FROM unstemmed)
    JOIN $porter_stems(unstemmed) USING (token)
    GROUP BY ALL
)
SELECT * EXCLUDE (text_id, tokens, stems), coalesce(stems, '') AS text_normalized
FROM unstemmed LEFT JOIN joined USING (text_id)
