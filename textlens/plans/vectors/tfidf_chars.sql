-- uses: cleaned_texts
WITH runs AS (
    SELECT split, pk_id, unnest(signs) AS a, unnest(signs[2:]) AS b, unnest(signs[3:]) AS c
    FROM (SELECT split, pk_id, string_split(text_normalized, '') AS signs FROM cleaned_texts)
),
terms AS (SELECT * FROM (SELECT split, pk_id, unnest([a || b, a || b || c]) AS term FROM runs) WHERE term IS NOT NULL)
SELECT * FROM $tfidf_weights(terms)
