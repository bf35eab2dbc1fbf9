-- uses: sequence_words
SELECT word, (row_number() OVER (ORDER BY count(*) DESC, word))::INT AS word_id, count(*) AS occurrences
FROM (SELECT unnest(words) AS word FROM sequence_words) GROUP BY word
