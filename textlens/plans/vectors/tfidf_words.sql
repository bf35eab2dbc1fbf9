-- uses: word_runs
SELECT * FROM $tfidf_weights(word_runs)
