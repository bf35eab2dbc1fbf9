-- uses: cleaned_texts
SELECT split, pk_id, term, term || ' ' || second AS pair, pair || ' ' || third AS triple
FROM (
    SELECT split, pk_id, unnest(words) AS term, unnest(words[2:]) AS second, unnest(words[3:]) AS third
    FROM cleaned_texts
)
