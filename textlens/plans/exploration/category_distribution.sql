-- uses: listing_rows
SELECT category, letters, $percentage_of(total) AS percentage
FROM (SELECT category, count(*) AS letters, sum(count(*)) OVER () AS total FROM listing_rows GROUP BY category)
WHERE category IS NOT NULL
