-- uses: token_pairs
SELECT w1 AS word, count(*) AS occurrences FROM token_pairs GROUP BY ALL
