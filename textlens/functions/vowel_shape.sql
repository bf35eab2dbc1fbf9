-- A lower-case word with V for each vowel and C for anything else; y is a vowel after a consonant.
regexp_replace($input, '[^aeiouy]|^y', 'C', 'g')
    .regexp_replace('[aeiou]', 'V', 'g').replace('Vy', 'VC').replace('yy', 'VC').replace('y', 'V')
