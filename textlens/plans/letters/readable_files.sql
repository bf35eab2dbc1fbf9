SELECT split, pk_id, $lf_newlines(body) AS body FROM letter_files WHERE body IS NOT NULL
