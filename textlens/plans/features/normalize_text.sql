-- uses: load_letters
SELECT split, pk_id, text_normalized FROM $normalized_bodies(load_letters)
