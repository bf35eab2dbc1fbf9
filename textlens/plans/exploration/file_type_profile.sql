-- uses: listing_rows
WITH counts AS (
    SELECT file_type, category, count(pk_id) AS letters, sum(letters) OVER (PARTITION BY file_type) AS total
    FROM (SELECT DISTINCT file_type FROM listing_rows WHERE file_type IS NOT NULL)
    CROSS JOIN (SELECT DISTINCT category FROM listing_rows WHERE category IS NOT NULL)
    LEFT JOIN listing_rows USING (file_type, category) GROUP BY file_type, category
)
SELECT * EXCLUDE (total), $percentage_of(total) AS percentage FROM counts
