-- uses: baseline_rules
WITH labelled AS (SELECT 'rules' AS run, * FROM baseline_rules WHERE category IS NOT NULL),
classes AS (
    SELECT category, support, correct,
        if(assigned = 0, 0, correct / assigned) AS p,
        if(support = 0, 0, correct / support) AS r,
        if(p + r = 0, 0, 2 * p * r / (p + r)) AS f
    FROM $class_counts(labelled)
)
SELECT * REPLACE (support::BIGINT AS support) FROM (
    SELECT 'class' AS kind, category AS name, p AS "precision", r AS recall, f AS f1, support FROM classes
    UNION ALL SELECT 'summary', 'accuracy', NULL, NULL, sum(correct) / sum(support), sum(support) FROM classes
    UNION ALL SELECT 'summary', 'macro avg', avg(p), avg(r), avg(f), sum(support) FROM classes
    UNION ALL SELECT 'summary', 'weighted avg',
        weighted_avg(p, support), weighted_avg(r, support), weighted_avg(f, support),
        sum(support) FROM classes
) WHERE support IS NOT NULL
