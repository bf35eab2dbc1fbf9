-- uses: token_pairs
SELECT w1, w2, count(*) AS occurrences FROM token_pairs WHERE w2 IS NOT NULL GROUP BY ALL
