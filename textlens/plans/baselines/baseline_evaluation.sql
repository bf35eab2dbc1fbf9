-- uses: load_letters, baseline_predictions
WITH labelled AS (SELECT * FROM baseline_predictions WHERE category IS NOT NULL)
SELECT run AS baseline, category, support, correct, if(support = 0, 0, correct / support) AS recall,
    sum(correct) OVER own / sum(support) OVER own AS accuracy,
    count(*) OVER own = (SELECT count(DISTINCT category) FROM load_letters) AS classes_complete
FROM $class_counts(labelled) WINDOW own AS (PARTITION BY run)
