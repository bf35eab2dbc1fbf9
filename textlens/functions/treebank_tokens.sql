-- The list of the tokens of a text: spaces are put around whatever is a token, in the order of the rules.
regexp_extract_all(
    (' ' || $input || ' ')
        .regexp_replace('[\t-\r\x1c-\x1f\x85\pZ]', ' ', 'g')
        .regexp_replace('([ (\[{<])"', '\1 `` ', 'g')
        .replace('"', ' '''' ')
        .regexp_replace('\.\.\.|--|[;@#$%&?!*()\[\]{}<>“”‘’«»]', ' \0 ', 'g')
        .regexp_replace('([,:])([^0-9])', ' \1 \2', 'g')
        .regexp_replace('([,:])([^0-9])', ' \1 \2', 'g')
        .replace(' ', '  ')
        .regexp_replace(' ([^ .]+)\. ', ' \1 . ', 'g')
        .regexp_replace('([^ ''])'' ', '\1 '' ', 'g')
        .regexp_replace('([^ ])([nN]''[tT]|''[sSmMdD]|''[lL][lL]|''[rRvV][eE]) ', '\1 \2 ', 'g'),
    '[^ ]+'
)
