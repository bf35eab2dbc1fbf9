-- uses: load_letters
SELECT * FROM $raw_features_of(load_letters)
