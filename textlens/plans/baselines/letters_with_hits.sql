-- uses: letters_with_features, ngram_exploration
SELECT * FROM letters_with_features JOIN ngram_exploration USING (split, pk_id)
