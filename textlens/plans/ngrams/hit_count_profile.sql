-- uses: load_letters, ngram_exploration
SELECT feature, category, hits, count(file_type) AS letters
FROM (UNPIVOT ngram_exploration ON COLUMNS(* EXCLUDE (split, pk_id)) INTO NAME feature VALUE hits)
JOIN load_letters USING (split, pk_id) WHERE category IS NOT NULL GROUP BY ALL
