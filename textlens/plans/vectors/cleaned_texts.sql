-- uses: clean_letters, normalize_text
SELECT split, pk_id, category, text_normalized, regexp_extract_all(text_normalized, '\w+') AS words
FROM clean_letters JOIN normalize_text USING (split, pk_id)
