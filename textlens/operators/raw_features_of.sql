-- The rows of a relation with the raw features in place of `body`.
SELECT * EXCLUDE (body, numbers),
    length(body)::INT AS letter_length,
    len($spaced_words(body))::INT AS word_count,
    letter_length / (word_count + 1) AS word_density,
    len(numbers)::INT AS enumeration_count,
    len(numbers) > 0 AS enumeration_presence,
    list_unique(numbers) < len(numbers) AS enumeration_repeated,
    lower(body) LIKE '%united states securities and exchange commission%'
        OR lower(body) LIKE '%washington, d.c. 20549-4628%'
        OR lower(body) LIKE '%division of corporation finance%' AS sec_header_presence,
    regexp_matches(lower(body), 'responses? :') AS response_presence,
    lower(body) LIKE '%we have reviewed your filing and have the following comments.%'
        OR lower(body) LIKE '%after reviewing your response to these comments, we may have additional comments.%'
        AS cl_sentence_presence
FROM (SELECT *, regexp_extract_all(body, '\n([0-9][0-9]?)\.[\t-\r\x1c-\x1f\x85\pZ][a-zA-Z]', 1) AS numbers FROM $input)
