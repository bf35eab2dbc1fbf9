-- Unit-length TF-IDF of a relation with one row per letter and occurrence of a `term`.
SELECT split, pk_id, term, term_index, raw / sqrt(sum(raw * raw) OVER (PARTITION BY split, pk_id)) AS weight
FROM (
    SELECT split, pk_id, term, term_index, count(*) * any_value(idf) AS raw
    FROM $input JOIN $idf_vocabulary($input) USING (term) GROUP BY ALL
)
