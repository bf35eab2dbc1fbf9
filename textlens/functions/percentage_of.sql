-- 100 * letters over a total to two decimals, halves to even. The integer part and an exact half fit a double.
round_even(
    10000 * letters // nullif($input, 0) + 0.5::DOUBLE + sign(10000 * letters % nullif($input, 0) * 2 - $input) / 4, 0
) / 100
