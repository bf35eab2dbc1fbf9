-- Naive Bayes for several runs. The input has a row per run and letter: run, width, smoothing, split, pk_id, category,
-- `cells` (a list of term_index and value) and whether it `trains` the run's model. The other letters are predicted.
WITH cell AS (SELECT * EXCLUDE (cells), unnest(cells, recursive := true) FROM $input),
sums AS (SELECT run, category AS class, term_index, sum(value) AS s FROM cell WHERE trains GROUP BY ALL),
classes AS (
    SELECT run, class, ln(n / sum(n) OVER (PARTITION BY run)) AS prior, coalesce(t, 0) AS t
    FROM (SELECT run, category AS class, count(*) AS n FROM $input WHERE trains GROUP BY ALL)
    LEFT JOIN (SELECT run, class, sum(s) AS t FROM sums GROUP BY ALL) USING (run, class)
),
evidence AS (
    SELECT run, split, pk_id, class,
        sum(value * ln((coalesce(s, 0) + smoothing) / (t + smoothing * width))) AS likelihood
    FROM cell JOIN classes USING (run) LEFT JOIN sums USING (run, class, term_index)
    WHERE NOT trains GROUP BY ALL
),
scores AS (
    SELECT run, split, pk_id, category, class, prior + coalesce(likelihood, 0) AS score,
        score - max(score) OVER (PARTITION BY run, split, pk_id) AS behind
    FROM $input JOIN classes USING (run) LEFT JOIN evidence USING (run, split, pk_id, class) WHERE NOT trains
)
SELECT run, split, pk_id, category, min(class) FILTER (behind >= -1e-9) AS predicted,
    arg_min(exp(behind), class) FILTER (behind >= -1e-9) / sum(exp(behind)) AS probability
FROM scores GROUP BY ALL
