-- uses: cleaned_texts
WITH kept AS (
    SELECT split, pk_id, list_filter(
        regexp_extract_all(left(text_normalized, 15000), '\w+'),
        lambda word: len(word) > 1 AND NOT list_contains(stops, word)
    ) AS words
    FROM cleaned_texts, (SELECT coalesce(list(word), []) AS stops FROM stop_words WHERE lang = 'english')
),
counts AS (
    SELECT split, pk_id, term, count(*) AS n
    FROM (
        SELECT split, pk_id, unnest([a, a || ' ' || b]) AS term
        FROM (SELECT split, pk_id, unnest(words) AS a, unnest(words[2:]) AS b FROM kept)
    ) WHERE term IS NOT NULL GROUP BY ALL
),
vocabulary AS (
    SELECT term, (row_number() OVER (ORDER BY term) - 1)::INT AS term_index, stddev_pop(coalesce(n, 0)) AS spread
    FROM (SELECT term FROM counts WHERE split = 'train' GROUP BY term ORDER BY sum(n) DESC, term LIMIT 5000)
    CROSS JOIN (SELECT split, pk_id FROM kept WHERE split = 'train')
    LEFT JOIN counts USING (split, pk_id, term) GROUP BY term
)
SELECT split, pk_id, term, term_index, n / if(spread = 0, 1, spread) AS scaled FROM counts JOIN vocabulary USING (term)
