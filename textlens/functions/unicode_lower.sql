-- Lower case with the two Unicode rules that lower() lacks: the dotted capital I and the final sigma.
lower(regexp_replace(replace($input, 'İ', 'i' || chr(775)), '([\p{Lu}\p{Ll}])Σ(\PL|$)', '\1ς\2', 'g'))
