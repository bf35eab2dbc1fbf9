-- uses: cleaned_texts
SELECT split, pk_id, regexp_extract_all(text_normalized, '(?:[^ [:punct:]]|'')+') AS words FROM cleaned_texts
