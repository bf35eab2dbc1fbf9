-- uses: load_letters, readable_arrivals
SELECT split, pk_id, category, master_tree, file_type, modified_at, body, arrival_id,
    CASE WHEN arrival_id IS NULL THEN 'kept'
         WHEN bool_or(arrival_id IS NULL) OVER (PARTITION BY split, pk_id) THEN 'updated' ELSE 'inserted' END AS outcome
FROM (
    SELECT load_letters.*, modified_at FROM load_letters JOIN letter_files USING (split, pk_id)
    UNION ALL BY NAME SELECT * FROM readable_arrivals WHERE split IN ('train', 'test')
)
QUALIFY row_number() OVER (PARTITION BY split, pk_id ORDER BY modified_at DESC, arrival_id DESC NULLS LAST) = 1
