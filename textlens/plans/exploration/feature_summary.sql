-- uses: letters_with_features, size_values
SELECT feature, count(value) AS letters, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS minimum,
    quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75,
    max(value) AS maximum
FROM (VALUES ('letter_length'), ('word_count'), ('word_density'), ('enumeration_count')) names(feature)
LEFT JOIN (
    SELECT feature, value FROM size_values
    UNION ALL SELECT 'enumeration_count', enumeration_count FROM letters_with_features
) USING (feature)
GROUP BY feature
