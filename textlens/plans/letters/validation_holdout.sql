-- uses: clean_letters
SELECT pk_id, category,
    if(row_number() OVER (ORDER BY pk_id) <= 4 * count(*) OVER () // 5, 'fit', 'validation') AS subset
FROM clean_letters WHERE split = 'train'
