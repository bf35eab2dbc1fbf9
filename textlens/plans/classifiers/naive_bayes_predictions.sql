-- uses: word_weight_vectors
WITH examples AS (SELECT 0 AS run, 1 AS smoothing, split = 'train' AS trains, * FROM word_weight_vectors)
SELECT pk_id, category, predicted, probability FROM $naive_bayes_posteriors(examples)
