-- uses: clean_letters, count_vectors, tfidf_words, tfidf_ngrams, tfidf_chars
WITH cell AS (
    SELECT 'count' AS vector_set, split, pk_id, term_index, occurrences::DOUBLE AS value FROM count_vectors
    UNION ALL SELECT 'tfidf_word', split, pk_id, term_index, weight FROM tfidf_words
    UNION ALL SELECT 'tfidf_ngram', split, pk_id, term_index, weight FROM tfidf_ngrams
    UNION ALL SELECT 'tfidf_char', split, pk_id, term_index, weight FROM tfidf_chars
)
SELECT vector_set, split, pk_id, category, coalesce(width, 0) AS width, coalesce(cells, []) AS cells
FROM (SELECT *, unnest(['count', 'tfidf_word', 'tfidf_ngram', 'tfidf_char']) AS vector_set FROM clean_letters)
LEFT JOIN (SELECT vector_set, count(DISTINCT term_index) AS width FROM cell GROUP BY ALL) USING (vector_set)
LEFT JOIN (
    SELECT vector_set, split, pk_id, list({term_index: term_index, value: value}) AS cells FROM cell GROUP BY ALL
) USING (vector_set, split, pk_id)
