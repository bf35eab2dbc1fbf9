"""Upserts and change detection for the letter table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, max_by, struct, when

from textlens.operators.joins import KeySet
from textlens.operators.letters import filter_readable_texts
from textlens.session import checkpoint
from textlens.sources.schemas import LETTER_GROUP_KEY, KEY, SPLITS

# Sort order for a letter's versions. Letters from the initial load have no arrival_id, so arrivals win any tie.
VERSION_COLUMNS = ["modified_at", "arrival_id"]


def with_rejection_reason(arrivals: DataFrame, need_split: bool) -> DataFrame:
    """Add a rejection `reason` column, which is null for valid arrivals."""
    reason = when(isnull("body"), "no_body")
    return arrivals.withColumn(
        "reason", reason.when(~col("split").isin(SPLITS) & need_split, "unknown_split")
    )


def rejections(arrivals: DataFrame) -> DataFrame:
    """Return deduplicated quarantine rows for the arrivals that have a rejection `reason`."""
    return (
        arrivals.where("reason IS NOT NULL")
        .select("arrival_id", *KEY, "reason")
        .distinct()
    )


def newest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each letter. Map-side aggregation prevents skew from frequently updated letters."""
    payload = struct(*(name for name in versions.columns if name not in KEY))
    latest = versions.groupBy(LETTER_GROUP_KEY).agg(
        max_by(payload, struct(*VERSION_COLUMNS)).alias("newest")
    )
    return latest.select(*KEY, "newest.*")


def select_upserts(letters: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Return the rows to upsert: each letter's latest valid arrival, if it is newer than any stored version.

    `outcome` is the letter's status relative to the initial load. Merging the same arrivals again is idempotent.
    """
    valid_arrivals = with_rejection_reason(arrivals, need_split=True).where(
        "reason IS NULL"
    )
    stored = KeySet(arrivals.select(LETTER_GROUP_KEY)).holders(
        letters.select(*KEY, *VERSION_COLUMNS, "outcome")
    )
    stored = stored.select(*KEY, struct(*VERSION_COLUMNS).alias("stored"), "outcome")
    candidates = filter_readable_texts(newest_versions(valid_arrivals)).join(
        stored, LETTER_GROUP_KEY, "left"
    )
    return (
        candidates.where(isnull("stored") | (struct(*VERSION_COLUMNS) > col("stored")))
        .withColumn(
            "outcome", expr("if(outcome IN ('kept', 'updated'), 'updated', 'inserted')")
        )
        .select(letters.columns)
    )


def find_changed_keys(before: DataFrame, after: DataFrame) -> KeySet:
    """Return the keys inserted, updated or deleted between two snapshots of the letter table, without reading text."""
    versions = before.select(*KEY, *VERSION_COLUMNS).unionByName(
        after.select(*KEY, *VERSION_COLUMNS)
    )
    version = struct(*VERSION_COLUMNS)
    is_changed = (count("*") == 1) | (F.min(version) != F.max(version))
    change_flags = versions.groupBy(LETTER_GROUP_KEY).agg(is_changed.alias("changed"))
    return KeySet(checkpoint(change_flags.where("changed").select(LETTER_GROUP_KEY)))
