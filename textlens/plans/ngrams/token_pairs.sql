-- uses: load_letters
SELECT split, pk_id, token, successor, $unicode_lower(token) AS w1, $unicode_lower(successor) AS w2
FROM (
    SELECT split, pk_id, unnest(tokens) AS token, unnest(tokens[2:]) AS successor
    FROM (SELECT split, pk_id, $treebank_tokens(body) AS tokens FROM load_letters)
)
