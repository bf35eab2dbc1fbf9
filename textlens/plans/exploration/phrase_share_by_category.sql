-- uses: load_letters, phrase_flags
WITH flags AS (
    SELECT flag, category, flag_value, file_type, count(*) FILTER (flag_value) OVER (PARTITION BY flag) AS corpus_true
    FROM (UNPIVOT phrase_flags ON COLUMNS(* EXCLUDE (split, pk_id)) INTO NAME flag VALUE flag_value)
    JOIN load_letters USING (split, pk_id)
)
SELECT flag, category, flag_value, count(file_type) AS letters,
    letters / nullif(sum(letters) OVER (PARTITION BY flag, category), 0) AS share, corpus_true
FROM flags WHERE category IS NOT NULL GROUP BY flag, category, flag_value, corpus_true
