-- uses: letters_with_features
SELECT category, unnest(['letter_length', 'word_count', 'word_density']) AS feature,
    unnest([letter_length, word_count, word_density]) AS value
FROM letters_with_features
