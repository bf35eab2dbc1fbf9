-- uses: load_letters
SELECT threshold, letters AS outliers, $percentage_of(total) AS percentage, coalesce(categories, []) AS categories
FROM (
    SELECT threshold, count(pk_id) AS total, count(*) FILTER (length(body) > threshold) AS letters,
        list_sort(list_distinct(list(category) FILTER (length(body) > threshold))) AS categories
    FROM (VALUES (35000), (40000)) limits(threshold) LEFT JOIN load_letters ON true GROUP BY threshold
)
