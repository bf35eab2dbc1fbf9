-- The runs of a text without white space.
regexp_extract_all($input, '[^\t-\r\x1c-\x1f\x85\pZ]+')
