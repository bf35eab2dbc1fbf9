-- The 5000 commonest terms of a relation with one row per letter and occurrence of a `term`.
-- uses: clean_letters
SELECT term, (row_number() OVER (ORDER BY term) - 1)::INT AS term_index,
    ln((1 + (SELECT count(*) FROM clean_letters)) / (1 + df)) + 1 AS idf
FROM (
    SELECT term, count(DISTINCT (split, pk_id)) AS df FROM $input GROUP BY term ORDER BY count(*) DESC, term LIMIT 5000
)
