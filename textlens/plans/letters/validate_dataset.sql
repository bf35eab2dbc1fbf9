-- uses: listing_rows
WITH variants AS (SELECT *, count(*) AS copies FROM listing_rows GROUP BY ALL),
problems AS (
    SELECT split, pk_id, 'repeated_row' AS problem FROM variants WHERE copies > 1
    UNION SELECT split, pk_id, 'conflicting_rows' FROM variants GROUP BY split, pk_id HAVING count(*) > 1
    UNION SELECT split, pk_id, 'no_category' FROM variants WHERE category IS NULL
    UNION SELECT split, pk_id, 'in_both_splits' FROM variants
        WHERE pk_id IN (SELECT pk_id FROM train_set INTERSECT SELECT pk_id FROM test_set)
    UNION SELECT split, pk_id, 'missing_file' FROM variants ANTI JOIN letter_files USING (split, pk_id)
    UNION SELECT split, pk_id, 'unlisted_file' FROM letter_files ANTI JOIN variants USING (split, pk_id)
    UNION SELECT split, pk_id, 'unreadable_file' FROM letter_files WHERE body IS NULL
    UNION SELECT split, pk_id, 'empty_file' FROM letter_files WHERE body = ''
)
SELECT split, pk_id, problem, coalesce(sum(copies), 0)::BIGINT AS listing_rows
FROM problems LEFT JOIN variants USING (split, pk_id) GROUP BY ALL
