-- uses: letters_with_hits
WITH facts AS (
    SELECT split, pk_id, category, file_type, enumeration_presence, unnest(range(8)) AS feature, unnest([
        enumeration_repeated::VARCHAR, file_type, enumeration_presence::VARCHAR, sec_header_presence::VARCHAR,
        cl_sentence_presence::VARCHAR, response_presence::VARCHAR, most_freq_words_count::VARCHAR,
        less_freq_bgs_count::VARCHAR
    ]) AS value
    FROM letters_with_hits
),
shares AS (
    SELECT feature, value, class, $percentage_of(total)::DECIMAL(9, 2) AS share
    FROM (
        SELECT feature, value, category AS class, count(*) AS letters,
            sum(letters) OVER (PARTITION BY feature, value) AS total
        FROM facts WHERE category IS NOT NULL AND file_type IS NOT NULL GROUP BY feature, value, category
    )
),
scores AS (
    SELECT pk_id, category, class, sum(share) AS points
    FROM (
        SELECT * REPLACE (if(feature = 0, 'true', value) AS value) FROM facts
        WHERE split = 'test' AND (feature > 0 OR enumeration_presence)
    ) LEFT JOIN shares USING (feature, value) GROUP BY ALL
)
SELECT pk_id, category, class AS predicted, points::DOUBLE AS score FROM scores
QUALIFY row_number() OVER (PARTITION BY pk_id ORDER BY points DESC NULLS FIRST, class DESC) = 1
