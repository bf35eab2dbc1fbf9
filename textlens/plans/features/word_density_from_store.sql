-- uses: readable_files
SELECT split, pk_id, letter_length, word_count, word_density FROM $raw_features_of(readable_files)
