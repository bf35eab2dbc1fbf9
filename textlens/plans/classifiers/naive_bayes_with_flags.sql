-- uses: clean_letters, flag_count_features
WITH examples AS (
    SELECT 0 AS run, 1 AS smoothing, split = 'train' AS trains, split, pk_id, category, width,
        list_transform(list_zip(indices, cells), lambda cell: {term_index: cell[1], value: cell[2]::DOUBLE}) AS cells
    FROM flag_count_features JOIN clean_letters USING (split, pk_id)
)
SELECT pk_id, category, predicted, probability FROM $naive_bayes_posteriors(examples)
