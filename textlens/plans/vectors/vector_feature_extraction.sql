-- uses: letter_vectors
SELECT vector_set, split, count(*) AS letters, width, sum(len(cells))::BIGINT AS nonzeros,
    count(*) FILTER (len(cells) = 0) AS zero_vectors,
    coalesce(sum(list_sum(list_transform(cells, lambda cell: cell.value))), 0) AS value_sum
FROM letter_vectors GROUP BY vector_set, split, width
