-- uses: load_letters, token_pairs, extreme_terms
WITH hits AS (
    SELECT DISTINCT split, pk_id, kind, side, place
    FROM token_pairs JOIN extreme_terms listed ON token = listed.w1 AND (kind = 'word' OR successor = listed.w2)
)
SELECT split, pk_id,
    (count(*) FILTER (kind = 'word' AND side = 'top'))::INT AS most_freq_words_count,
    (count(*) FILTER (kind = 'word' AND side = 'bottom'))::INT AS less_freq_words_count,
    (count(*) FILTER (kind = 'bigram' AND side = 'top'))::INT AS most_freq_bgs_count,
    (count(*) FILTER (kind = 'bigram' AND side = 'bottom'))::INT AS less_freq_bgs_count
FROM load_letters LEFT JOIN hits USING (split, pk_id) GROUP BY split, pk_id
