-- uses: load_letters
WITH short AS (SELECT * FROM load_letters WHERE category IS NOT NULL AND length(body) < 35000)
SELECT pk_id, split, category, file_type FROM short WHERE category IN (SELECT category FROM short WHERE split = 'train')
