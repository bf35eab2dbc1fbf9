-- uses: load_letters
WITH unstemmed AS MATERIALIZED (SELECT tokens FROM $tokens_to_stem(load_letters))
SELECT token, stem, occurrences, count(*) OVER (PARTITION BY stem) AS forms
FROM (SELECT token, count(*) AS occurrences FROM (SELECT unnest(tokens) AS token FROM unstemmed) GROUP BY token)
JOIN $porter_stems(unstemmed) USING (token)
