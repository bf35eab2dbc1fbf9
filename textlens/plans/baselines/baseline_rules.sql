-- uses: letters_with_hits
SELECT pk_id, category, ['RL', 'CL', 'UU', 'UU', 'UR', 'RL'][rule_number] AS predicted, rule_number
FROM (
    SELECT *, CASE WHEN response_presence THEN 1 WHEN cl_sentence_presence THEN 2 WHEN NOT sec_header_presence THEN 3
                   WHEN most_freq_words_count = 0 THEN 4 WHEN less_freq_bgs_count = 1 THEN 5 ELSE 6 END AS rule_number
    FROM letters_with_hits WHERE split = 'test'
)
