"""Helpers for collecting small results to the driver with a row limit."""

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import isnotnull

# Categories become array indices and report rows. Exceeding this limit means the wrong column was used as the label.
MAX_CATEGORIES = 100_000


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows of `df`. Raise ValueError instead of truncating if there are more than `limit`."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"more than {limit} {description}")
    return rows


def collect_category_names(df: DataFrame) -> list[str]:
    """Return the distinct non-null categories, sorted by code point."""
    categories = df.where(isnotnull("category")).select("category").distinct()
    return sorted(
        row.category
        for row in collect_at_most(categories, MAX_CATEGORIES, "categories")
    )
