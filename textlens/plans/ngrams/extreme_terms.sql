-- uses: word_frequencies, bigram_frequencies
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY kind ORDER BY occurrences DESC, w1, w2) AS top,
        count(*) OVER (PARTITION BY kind) AS terms
    FROM (
        SELECT 'bigram' AS kind, w1, w2, occurrences FROM bigram_frequencies
        UNION ALL SELECT 'word', word, NULL, occurrences FROM word_frequencies
    )
)
SELECT * FROM (
    SELECT kind, 'top' AS side, top::INT AS place, w1, w2, occurrences FROM ranked
    UNION ALL SELECT kind, 'bottom', (terms + 1 - top)::INT, w1, w2, occurrences FROM ranked
) WHERE place <= if(kind = 'word', 10, 20)
