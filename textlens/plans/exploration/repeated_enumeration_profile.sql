-- uses: letters_with_features
SELECT category, letters, $percentage_of(total) AS percentage
FROM (
    SELECT category, count(file_type) FILTER (enumeration_repeated) AS letters, sum(letters) OVER () AS total
    FROM letters_with_features WHERE category IS NOT NULL AND enumeration_presence GROUP BY category
)
