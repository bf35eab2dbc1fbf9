-- Each distinct token in the `tokens` lists of a relation, with its stem.
WITH plural AS (
    SELECT token, CASE WHEN token SIMILAR TO '.*(sses|ies)' THEN token[:-3]
                       WHEN token SIMILAR TO '.*[^s]s' THEN token[:-2] ELSE token END AS word
    FROM (SELECT DISTINCT unnest(tokens) AS token FROM $input)
), participle AS (
    SELECT token, CASE
        WHEN word LIKE '%eed' THEN if($syllable_measure(base) > 0, word[:-2], word)
        WHEN base = word OR $vowel_shape(base) NOT LIKE '%V%' THEN word
        WHEN base SIMILAR TO '.*(at|bl|iz)' THEN base || 'e'
        WHEN base[-1] = base[-2] AND $vowel_shape(base) LIKE '%C' THEN if(base SIMILAR TO '.*[lsz]', base, base[:-2])
        WHEN $vowel_shape(base) SIMILAR TO 'C+VC' AND base SIMILAR TO '.*[^wxy]' THEN base || 'e'
        ELSE base END AS word
    FROM (SELECT *, regexp_replace(word, '(eed|ed|ing)$', '') AS base FROM plural)
), final_y AS (
    SELECT token, if(word LIKE '%y' AND $vowel_shape(base) LIKE '%V%', base || 'i', word) AS word
    FROM (SELECT *, word[:-2] AS base FROM participle)
), double_suffix AS (
    SELECT token, if(base != word AND $syllable_measure(base) > 0, base || rules[word[len(base) + 1:]], word) AS word
    FROM (SELECT *, MAP {
        'ational': 'ate', 'tional': 'tion', 'enci': 'ence', 'anci': 'ance', 'izer': 'ize', 'abli': 'able', 'alli': 'al',
        'entli': 'ent', 'eli': 'e', 'ousli': 'ous', 'ization': 'ize', 'ation': 'ate', 'ator': 'ate', 'alism': 'al',
        'iveness': 'ive', 'fulness': 'ful', 'ousness': 'ous', 'aliti': 'al', 'iviti': 'ive', 'biliti': 'ble'
    } AS rules, regexp_replace(word, '(' || array_to_string(map_keys(rules), '|') || ')$', '') AS base FROM final_y)
), derivation AS (
    SELECT token, if(base != word AND $syllable_measure(base) > 0, base || rules[word[len(base) + 1:]], word) AS word
    FROM (SELECT *, MAP {
        'icate': 'ic', 'ative': '', 'alize': 'al', 'iciti': 'ic', 'ical': 'ic', 'ful': '', 'ness': ''
    } AS rules, regexp_replace(word, '(' || array_to_string(map_keys(rules), '|') || ')$', '') AS base
    FROM double_suffix)
), residue AS (
    SELECT token, if($syllable_measure(base) > 1 AND word NOT SIMILAR TO '.*[^st]ion', base, word) AS word
    FROM (SELECT *, regexp_replace(
        word, '(al|ance|ence|er|ic|able|ible|ant|ement|ment|ent|ion|ou|ism|ate|iti|ous|ive|ize)$', ''
    ) AS base FROM derivation)
), final_e AS (
    SELECT token, if(
        $syllable_measure(base) > 0 AND NOT ($vowel_shape(base) SIMILAR TO 'C+VC' AND base SIMILAR TO '.*[^wxy]'),
        base, word
    ) AS word
    FROM (SELECT *, regexp_replace(word, 'e$', '') AS base FROM residue)
)
SELECT token, CASE WHEN len(token) < 3 THEN token
                   WHEN word LIKE '%ll' AND $syllable_measure(word) > 1 THEN word[:-2] ELSE word END AS stem
FROM final_e
