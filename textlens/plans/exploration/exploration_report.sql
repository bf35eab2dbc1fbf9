-- uses: letters_with_features
WITH flags AS (
    UNPIVOT letters_with_features ON enumeration_presence, sec_header_presence, response_presence, cl_sentence_presence
    INTO NAME flag VALUE flag_value
),
counts AS (
    SELECT flag, flag_value, category, count(file_type) AS letters,
        sum(letters) OVER (PARTITION BY flag, flag_value) AS total
    FROM (SELECT DISTINCT flag, flag_value FROM flags)
    CROSS JOIN (SELECT DISTINCT category FROM flags WHERE category IS NOT NULL)
    LEFT JOIN flags USING (flag, flag_value, category) GROUP BY flag, flag_value, category
)
SELECT * EXCLUDE (total), $percentage_of(total) AS percentage FROM counts
