SELECT DISTINCT * REPLACE ($lf_newlines(body) AS body) FROM letter_arrivals WHERE body IS NOT NULL
