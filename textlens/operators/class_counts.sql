-- Support, predictions and right predictions per `run` and category of a relation of predictions.
SELECT run, name AS category,
    count(*) FILTER (name = category) AS support,
    count(*) FILTER (name = predicted) AS assigned,
    count(*) FILTER (name = category AND name = predicted) AS correct
FROM (SELECT *, unnest(list_distinct([category, predicted])) AS name FROM $input)
GROUP BY run, name
