-- uses: sequence_words, word_index
SELECT split, pk_id, coalesce(ids, []) AS word_ids, words
FROM sequence_words LEFT JOIN (
    SELECT split, pk_id, list(word_id ORDER BY position) AS ids
    FROM (SELECT split, pk_id, unnest(words) AS word, generate_subscripts(words, 1) AS position FROM sequence_words)
    JOIN word_index USING (word) GROUP BY ALL
) USING (split, pk_id)
