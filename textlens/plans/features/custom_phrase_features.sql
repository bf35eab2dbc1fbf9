-- uses: readable_files
SELECT split, pk_id, feature, (count(*) FILTER (phrase != '' AND contains(body, phrase)))::INT AS matched,
    matched > 0 AS present
FROM (SELECT split, pk_id, $unicode_lower(body) AS body FROM readable_files),
    (SELECT DISTINCT feature, $unicode_lower(phrase) AS phrase FROM flag_phrases)
GROUP BY split, pk_id, feature
