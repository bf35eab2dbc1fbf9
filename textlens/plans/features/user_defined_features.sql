-- uses: readable_files
SELECT split, pk_id, unnest(['line_breaks', 'longest_word', 'distinct_words']) AS feature,
    unnest([
        len(string_split(body, chr(10))) - 1,
        coalesce(list_max(list_transform(words, lambda word: length(word))), 0),
        len(list_distinct(words))
    ])::VARCHAR AS feature_value
FROM (SELECT *, $spaced_words(body) AS words FROM readable_files)
