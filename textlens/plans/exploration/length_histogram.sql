-- uses: letters_with_features
WITH extent AS (
    SELECT count(*) AS n, if(min(letter_length) = max(letter_length), 0.5, 0)::DOUBLE AS margin,
        min(letter_length) - margin AS lo, max(letter_length) + margin AS hi
    FROM letters_with_features HAVING n > 0
),
grids AS (SELECT *, unnest([100, 1000]) AS bins FROM extent),
counts AS (
    SELECT bins, least(floor((letter_length - lo) * bins / (hi - lo)), bins - 1)::INT AS bin, count(*) AS found
    FROM letters_with_features, grids GROUP BY ALL
)
SELECT bins, bin, lo + bin * ((hi - lo) / bins) AS bin_start, coalesce(found, 0) AS letters,
    letters / (n * ((hi - lo) / bins)) AS density
FROM (SELECT *, unnest(range(bins))::INT AS bin FROM grids) LEFT JOIN counts USING (bins, bin)
