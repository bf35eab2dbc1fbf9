-- uses: load_letters
SELECT split, pk_id,
    contains(lowered, 'defense in any proceeding initiated by') AS acak_1,
    contains(lowered, 'or any person under') AS acak_2,
    contains(lowered, 'from taking any action') AS acak_3,
    acak_1 AND acak_2 AS acak_1_2,
    acak_1 AND acak_3 AS acak_1_3,
    acak_1 AND acak_2 AND acak_3 AS acak_all,
    contains(lowered, 'financial statements') AS cl_2,
    contains(lowered, 'branch chief') AS fl_0,
    contains(lowered, 'chief financial') AS fl_1,
    contains(lowered, 'financial officer') AS fl_2,
    contains(lowered, '10-k for') AS fl_3,
    contains(lowered, 'form 10-k') AS fl_4
FROM (SELECT *, $unicode_lower(body) AS lowered FROM load_letters)
