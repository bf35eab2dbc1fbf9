-- uses: load_letters, clean_letters, id_sequences
WITH common AS (
    SELECT round_even(max(mean), 0)::INT AS max_len
    FROM (
        SELECT avg(length(body)) AS mean FROM load_letters SEMI JOIN clean_letters USING (split, pk_id) GROUP BY split
    )
)
SELECT split, pk_id, max_len, len(word_ids)::INT AS id_count,
    list_reverse(list_resize(list_reverse(word_ids), max_len, 0)) AS padded
FROM id_sequences, common
