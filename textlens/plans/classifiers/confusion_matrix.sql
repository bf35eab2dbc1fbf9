-- uses: train_categories, naive_bayes_predictions
SELECT category, predicted, count(pk_id) AS letters,
    coalesce(letters / nullif(sum(letters) OVER (PARTITION BY category), 0), 0) AS share
FROM (SELECT category FROM train_categories) CROSS JOIN (SELECT category AS predicted FROM train_categories)
LEFT JOIN naive_bayes_predictions USING (category, predicted) GROUP BY category, predicted
