-- uses: clean_letters, tfidf_words
SELECT split, pk_id, category, (SELECT count(DISTINCT term) FROM tfidf_words) AS width, cells
FROM clean_letters LEFT JOIN (
    SELECT split, pk_id, list({term_index: term_index, value: weight}) AS cells FROM tfidf_words GROUP BY ALL
) USING (split, pk_id)
