-- How often a vowel is followed by a consonant.
len(regexp_extract_all($vowel_shape($input), 'VC'))
