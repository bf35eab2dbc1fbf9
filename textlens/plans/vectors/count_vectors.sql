-- uses: word_runs
SELECT split, pk_id, term, dense_rank() OVER (ORDER BY term) - 1 AS term_index, count(*)::INT AS occurrences
FROM (SELECT split, pk_id, unnest([term, pair]) AS term FROM word_runs)
WHERE term IS NOT NULL GROUP BY split, pk_id, term
