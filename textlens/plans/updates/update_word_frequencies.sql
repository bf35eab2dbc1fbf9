-- uses: word_frequencies, upsert_letters
SELECT word, coalesce(occurrences, 0) AS old_count, coalesce(recounted, 0) AS new_count
FROM word_frequencies FULL JOIN (
    SELECT $unicode_lower(token) AS word, count(*) AS recounted
    FROM (SELECT unnest($treebank_tokens(body)) AS token FROM upsert_letters) GROUP BY ALL
) USING (word)
WHERE old_count != new_count
