-- uses: size_values
WITH extent AS (
    SELECT category, feature, count(*) AS n, if(min(value) = max(value), 0.5, 0)::DOUBLE AS margin,
        min(value) - margin AS lo, max(value) + margin AS hi
    FROM size_values WHERE category IS NOT NULL GROUP BY category, feature
),
counts AS (
    SELECT category, feature, least(floor((value - lo) * 100 / (hi - lo)), 99)::INT AS bin, count(*) AS found
    FROM size_values JOIN extent USING (category, feature) GROUP BY ALL
)
SELECT category, feature, bin, lo + bin * ((hi - lo) / 100) AS bin_start, coalesce(found, 0) AS letters,
    letters / (n * ((hi - lo) / 100)) AS density
FROM (SELECT *, unnest(range(100))::INT AS bin FROM extent) LEFT JOIN counts USING (category, feature, bin)
