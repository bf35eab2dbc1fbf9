-- uses: clean_letters
SELECT category, (row_number() OVER (ORDER BY category) - 1)::INT AS label
FROM (SELECT DISTINCT category FROM clean_letters WHERE split = 'train')
