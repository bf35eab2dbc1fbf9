"""Validation, data quality checks and cleaning for building the letter table from listings and text files."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from textlens.functions.text import unify_newlines
from textlens.operators.joins import KeySet, broadcast_if_small
from textlens.session import checkpoint
from textlens.sources.schemas import LETTER_GROUP_KEY, KEY, LISTING_FIELDS

MAX_FILTER_CATEGORIES = 100


def aggregate_listings_by_id(listings: DataFrame) -> DataFrame:
    """Deduplicate listings to one row per id, flagging ids whose rows have conflicting fields."""
    fields = struct(*LISTING_FIELDS)
    bounds = listings.groupBy(LETTER_GROUP_KEY).agg(
        F.min(fields).alias("least"), F.max(fields).alias("greatest")
    )
    return bounds.select(*KEY, "least.*", expr("least != greatest AS conflicting"))


def filter_readable_texts(texts: DataFrame) -> DataFrame:
    """Drop rows with a null body and normalize line endings to LF."""
    return texts.where("body IS NOT NULL").withColumn(
        "body", unify_newlines(col("body"))
    )


def get_valid_listings(listings: DataFrame) -> DataFrame:
    return (
        aggregate_listings_by_id(listings).where("NOT conflicting").drop("conflicting")
    )


def join_valid_listings(texts: DataFrame, listings: DataFrame) -> DataFrame:
    """Inner join `texts` to the non-conflicting listings, adding the listing fields."""
    return get_valid_listings(listings).join(
        texts.drop(*LISTING_FIELDS), LETTER_GROUP_KEY
    )


def filter_listed_texts(texts: DataFrame, listings: DataFrame) -> DataFrame:
    """Return the texts that have a valid listing, without adding the listing fields.

    Filtering out the few rejected keys avoids shuffling all texts into a join.
    """
    rejected_keys = texts.select(LETTER_GROUP_KEY).join(
        get_valid_listings(listings), LETTER_GROUP_KEY, "left_anti"
    )
    return KeySet(checkpoint(rejected_keys)).others(texts)


def _count_listing_copies(listings: DataFrame) -> DataFrame:
    return listings.groupBy(*LETTER_GROUP_KEY, *LISTING_FIELDS).agg(
        count("*").alias("copies")
    )


def find_rejected_listings(
    listings: DataFrame, letters: DataFrame, get_files: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the listing rows with no matching letter, with the rejection `reason` and their number of `copies`."""
    rejected = aggregate_listings_by_id(listings).join(
        letters, LETTER_GROUP_KEY, "left_anti"
    )
    rejected = rejected.join(
        get_files(rejected).select(*KEY, lit(True).alias("filed")),
        LETTER_GROUP_KEY,
        "left",
    )
    reason = "CASE WHEN conflicting THEN 'conflicting_rows' WHEN filed THEN 'unreadable_file' ELSE 'missing_file' END"
    return _count_listing_copies(listings).join(
        rejected.select(*KEY, expr(reason).alias("reason")), LETTER_GROUP_KEY
    )


def find_data_quality_issues(listings: DataFrame, letter_files: DataFrame) -> DataFrame:
    """Return one row per id and failed check, with the id's listing row count."""
    combined = (
        _count_listing_copies(listings)
        .selectExpr(*KEY, "copies", "category IS NULL AS unlabelled")
        .unionByName(
            letter_files.selectExpr(
                *KEY, "coalesce(octet_length(body), -1) AS file_bytes"
            ),
            allowMissingColumns=True,
        )
    )
    id_stats = combined.groupBy(LETTER_GROUP_KEY).agg(
        expr("coalesce(sum(copies), 0) AS listing_rows"),
        expr("count(copies) AS variants"),
        expr("bool_or(unlabelled) AS unlabelled"),
        expr("max(file_bytes) AS file_bytes"),
    )
    checks = {
        "repeated_row": "listing_rows > variants",
        "conflicting_rows": "variants > 1",
        "no_category": "unlabelled",
        "in_both_splits": "variants > 0 AND listings > 1",
        "missing_file": "file_bytes IS NULL",
        "unlisted_file": "variants = 0",
        "unreadable_file": "file_bytes = -1",
        "empty_file": "file_bytes = 0",
    }
    issues = array_compact(
        array(*(when(expr(condition), issue) for issue, condition in checks.items()))
    )
    id_stats = id_stats.withColumn(
        "listings", count_if(col("variants") > 0).over(Window.partitionBy("pk_id"))
    )
    return id_stats.select(*KEY, explode(issues).alias("problem"), "listing_rows")


def drop_untrained_categories(letters: DataFrame) -> DataFrame:
    """Drop test letters whose category is absent from the training set. Reads `letters` twice."""
    train_categories = letters.where("split = 'train'").select("category").distinct()
    names = [
        row.category
        for row in train_categories.limit(MAX_FILTER_CATEGORIES + 1).collect()
    ]
    if len(names) <= MAX_FILTER_CATEGORIES:
        return letters.where(col("category").isin(names))
    return letters.join(
        broadcast_if_small(train_categories), "category", "left_semi"
    ).select(letters.columns)


def clean(letters: DataFrame, max_length: int) -> DataFrame:
    """Filter to the letters used for model training and testing. Requires a `letter_length` column."""
    return drop_untrained_categories(
        letters.where(isnotnull("category") & (col("letter_length") < max_length))
    )


def count_removed_letters(
    letters: DataFrame, cleaned: DataFrame, max_length: int
) -> DataFrame:
    """Count the letters removed during cleaning, by reason, split and category."""
    reason = (
        when(isnull("category"), "unlabelled")
        .when(col("letter_length") >= max_length, "too_long")
        .otherwise("category_not_in_train")
    )
    removed = letters.join(cleaned, LETTER_GROUP_KEY, "left_anti")
    return removed.groupBy(reason.alias("reason"), "split", "category").agg(
        count("*").alias("letters")
    )
