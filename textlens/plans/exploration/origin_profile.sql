-- uses: load_letters
SELECT master_tree, category, letters, $percentage_of(total) AS percentage, median_length
FROM (
    SELECT master_tree, category, count(*) AS letters, sum(letters) OVER (PARTITION BY master_tree) AS total,
        median(length(body)) AS median_length
    FROM load_letters WHERE master_tree IS NOT NULL AND category IS NOT NULL AND file_type IS NOT NULL
    GROUP BY master_tree, category
)
