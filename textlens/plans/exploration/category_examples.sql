-- uses: listing_rows
SELECT category, (row_number() OVER (PARTITION BY category ORDER BY split = 'test', pk_id))::INT AS place, split, pk_id
FROM (SELECT DISTINCT category, split, pk_id FROM listing_rows WHERE category IS NOT NULL)
QUALIFY place <= 5
