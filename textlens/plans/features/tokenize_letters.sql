SELECT split, pk_id, $treebank_tokens(body) AS tokens, len(tokens)::INT AS token_count FROM letter_files
