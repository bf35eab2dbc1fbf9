-- uses: letters_with_features
SELECT * EXCLUDE (category, master_tree, file_type) FROM letters_with_features
