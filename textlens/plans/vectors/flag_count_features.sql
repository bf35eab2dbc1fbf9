-- uses: clean_letters, letters_with_features, count_vectors
WITH flags AS (
    SELECT split, pk_id, unnest(range(4)) AS flag,
        unnest([sec_header_presence, response_presence, enumeration_presence, enumeration_repeated]) AS flag_value
    FROM letters_with_features SEMI JOIN clean_letters USING (split, pk_id)
),
indicators AS (
    SELECT *, row_number() OVER (ORDER BY flag, flag_value) - 1 AS position
    FROM (SELECT DISTINCT flag, flag_value FROM flags WHERE split = 'train')
),
cell AS (
    SELECT split, pk_id, position, 1 AS value FROM flags LEFT JOIN indicators USING (flag, flag_value)
    UNION ALL SELECT split, pk_id, term_index + (SELECT count(*) FROM indicators), occurrences FROM count_vectors
)
SELECT split, pk_id, (SELECT count(*) FROM indicators) + (SELECT count(DISTINCT term) FROM count_vectors) AS width,
    list(position ORDER BY position) AS indices, list(value ORDER BY position) AS cells
FROM cell GROUP BY split, pk_id HAVING count(position) = count(*)
