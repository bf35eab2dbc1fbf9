-- A text with LF for every line end.
regexp_replace($input, '\r\n?', chr(10), 'g')
