-- uses: listing_rows, readable_files
SELECT split, pk_id, category, master_tree, file_type, body
FROM (SELECT * FROM (SELECT DISTINCT * FROM listing_rows) QUALIFY count(*) OVER (PARTITION BY split, pk_id) = 1)
JOIN readable_files USING (split, pk_id)
