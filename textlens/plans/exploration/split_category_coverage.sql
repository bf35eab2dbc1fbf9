-- uses: listing_rows
SELECT category,
    count(DISTINCT pk_id) FILTER (split = 'train') AS train_letters,
    count(DISTINCT pk_id) FILTER (split = 'test') AS test_letters,
    if(min(split) = max(split), min(split) || '_only', 'both') AS coverage
FROM listing_rows WHERE category IS NOT NULL GROUP BY category
