-- uses: letters_with_features
SELECT category, enumeration_count, count(file_type) AS letters
FROM letters_with_features WHERE category IS NOT NULL GROUP BY ALL
