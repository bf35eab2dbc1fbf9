-- uses: upsert_letters
SELECT * EXCLUDE (category, master_tree, file_type, modified_at, arrival_id, outcome), outcome != 'kept' AS recomputed
FROM $raw_features_of(upsert_letters)
