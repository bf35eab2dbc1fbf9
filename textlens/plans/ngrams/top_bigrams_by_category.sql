-- uses: load_letters
WITH lowered AS (SELECT * REPLACE ($unicode_lower(body) AS body) FROM load_letters WHERE category IS NOT NULL),
pairs AS (
    SELECT category, split, pk_id, unnest(tokens) AS w1, unnest(tokens[2:]) AS w2
    FROM (SELECT *, $treebank_tokens(body) AS tokens FROM lowered)
)
SELECT category, (row_number() OVER (PARTITION BY category ORDER BY count(*) DESC, w1, w2))::INT AS place, w1, w2,
    count(*) AS occurrences, count(DISTINCT (split, pk_id)) AS letters
FROM pairs WHERE w2 IS NOT NULL GROUP BY category, w1, w2 QUALIFY place <= 20
