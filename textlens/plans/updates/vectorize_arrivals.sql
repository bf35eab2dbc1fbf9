-- uses: word_runs, readable_arrivals
SELECT arrival_id, term, term_index, raw / sqrt(sum(raw * raw) OVER (PARTITION BY arrival_id)) AS weight
FROM (
    SELECT arrival_id, term, term_index, count(*) * any_value(idf) AS raw
    FROM (
        SELECT arrival_id, unnest(regexp_extract_all(text_normalized, '\w+')) AS term
        FROM $normalized_bodies(readable_arrivals)
    ) JOIN $idf_vocabulary(word_runs) USING (term) GROUP BY ALL
)
