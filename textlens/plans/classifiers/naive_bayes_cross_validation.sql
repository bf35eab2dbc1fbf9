-- uses: word_weight_vectors
WITH examples AS (
    SELECT {setting: setting, fold: fold} AS run, setting::DOUBLE AS smoothing, own_fold != fold AS trains, letters.*
    FROM (
        SELECT *, (row_number() OVER (PARTITION BY category ORDER BY pk_id) - 1) % 5 AS own_fold
        FROM word_weight_vectors WHERE split = 'train'
    ) letters, range(5) folds(fold), (VALUES (0.01), (0.10), (1.00)) settings(setting)
),
results AS (
    SELECT run.setting AS smoothing, run.fold::INT AS fold, count(*) AS letters,
        count(*) FILTER (predicted = category) AS correct
    FROM examples LEFT JOIN $naive_bayes_posteriors(examples) USING (run, pk_id, category) WHERE NOT trains GROUP BY ALL
)
SELECT *, rank() OVER (ORDER BY round(mean_accuracy, 12) DESC, smoothing DESC) = 1 AS best
FROM (SELECT *, avg(correct / letters) OVER (PARTITION BY smoothing) AS mean_accuracy FROM results)
