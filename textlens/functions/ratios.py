"""Column expressions for ratios of counts."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, coalesce, lit, nullif, try_divide


def basis_points(numerator: Column, denominator: Column) -> Column:
    """Return the ratio in whole basis points, rounded half to even, or null if `denominator` is 0.

    Uses integer arithmetic because floating-point error would round some ties incorrectly.
    """
    scaled = numerator.cast("bigint") * 10_000
    denominator = nullif(denominator, lit(0))
    quotient = call_function("div", scaled, denominator)
    return quotient + (scaled % denominator * 2 + quotient % 2 > denominator).cast(
        "bigint"
    )


def percentage(numerator: Column, denominator: Column) -> Column:
    """Return the ratio as a percentage with two decimals, rounded half to even, or null if `denominator` is 0."""
    return basis_points(numerator, denominator) / 100


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))
