-- The rows of a relation with, in place of `body`, the `tokens` that the normalization stems.
WITH dropped AS (SELECT coalesce(list(word), []) AS words FROM stop_words WHERE lang = 'english'),
lowered AS (SELECT * REPLACE ($unicode_lower(body) AS body) FROM $input),
kept AS (
    SELECT lowered.* REPLACE (coalesce(array_to_string(list_filter(
        $treebank_tokens(body), lambda token: NOT list_contains(words, token) AND token NOT SIMILAR TO '[[:punct:]]'
    ), ' '), '').regexp_replace('[^\x00-\x7f]', '', 'g') AS body)
    FROM lowered, dropped
)
SELECT * EXCLUDE (body), $treebank_tokens(body) AS tokens FROM kept
