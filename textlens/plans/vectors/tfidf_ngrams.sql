-- uses: word_runs
WITH terms AS (
    SELECT * FROM (SELECT split, pk_id, unnest([pair, triple]) AS term FROM word_runs) WHERE term IS NOT NULL
)
SELECT * FROM $tfidf_weights(terms)
