-- uses: clean_letters, train_categories
SELECT split, pk_id, category, label, list_transform(range(classes), lambda code: (code = label)::INT) AS one_hot
FROM clean_letters JOIN (SELECT *, count(*) OVER () AS classes FROM train_categories) USING (category)
