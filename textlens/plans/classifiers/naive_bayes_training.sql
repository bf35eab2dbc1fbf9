-- uses: train_categories, letter_vectors
WITH examples AS (SELECT vector_set AS run, 1 AS smoothing, split = 'train' AS trains, * FROM letter_vectors),
predictions AS (SELECT * FROM $naive_bayes_posteriors(examples)),
counts AS (
    SELECT run AS vector_set, category, coalesce(support, 0) AS support, coalesce(assigned, 0) AS assigned,
        coalesce(correct, 0) AS correct
    FROM (SELECT DISTINCT run FROM examples) CROSS JOIN train_categories
    LEFT JOIN $class_counts(predictions) USING (run, category)
)
SELECT *, if(assigned = 0, 0, correct / assigned) AS "precision", if(support = 0, 0, correct / support) AS recall,
    if(correct = 0, 0, 2 * correct / (assigned + support)) AS f1,
    bool_and(assigned + support > 0) OVER (PARTITION BY vector_set) AS classes_complete
FROM counts
