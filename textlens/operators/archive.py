"""Archived features from older store versions, exported as strings with one row per letter, version and feature."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when

from textlens.operators.features import attach_features
from textlens.sources.schemas import LETTER_GROUP_KEY, KEY

# Valid string format for each data type. Nine digits always fit in an int.
VALID_VALUE_PATTERNS = {
    "int": r"[0-9]{1,9}",
    "double": r"[0-9]{1,9}(\.[0-9]+)?",
    "boolean": r"True|False",
    "string": r"(?s).*",
}


@dataclass(frozen=True)
class ArchivedFeature:
    """The name, store version and data type of an archived feature to load."""

    name: str
    version: str
    data_type: str

    def __str__(self) -> str:
        return f"{self.version}:{self.name}"

    def matches(self) -> Column:
        return (col("feature") == self.name) & (col("store_version") == self.version)

    def parse(self, raw_value: Column) -> Column:
        """Cast to the feature's type, or return null unless the whole string is valid. Stricter than a plain cast."""
        return when(
            raw_value.rlike(rf"\A({VALID_VALUE_PATTERNS[self.data_type]})\z"),
            raw_value.try_cast(self.data_type),
        )

    def values(self, archive: DataFrame) -> DataFrame:
        """Select the letter key and the parsed value, aliased as `version:name`."""
        return archive.where(self.matches()).select(
            *KEY, self.parse(col("feature_value")).alias(str(self))
        )


def attach_archived_features(
    letters: DataFrame, archive: DataFrame, features: list[ArchivedFeature]
) -> DataFrame:
    """Add the parsed features and each letter's count of `malformed` values, using a single scan and join."""
    raw_value = col("feature_value")
    is_requested = lit(False)
    for feature in features:
        is_requested |= feature.matches()
    parsed_df = archive.where(is_requested & raw_value.isNotNull()).select(
        *KEY,
        *(
            when(feature.matches(), feature.parse(raw_value)).alias(feature.name)
            for feature in features
        ),
    )
    malformed_count = count("*") - sum(count(feature.name) for feature in features)
    features_df = parsed_df.groupBy(LETTER_GROUP_KEY).agg(
        *(F.max(feature.name).alias(feature.name) for feature in features),
        malformed_count.cast("int").alias("malformed"),
    )
    return attach_features(letters, features_df).fillna({"malformed": 0})


def compute_archive_coverage(letters: DataFrame, archive: DataFrame) -> DataFrame:
    """Count stored rows, null values, orphaned rows and missing letters per version and feature."""
    joined_df = archive.join(
        letters.select(*KEY, lit(True).alias("listed")), LETTER_GROUP_KEY, "left"
    )
    counts = joined_df.groupBy("store_version", "feature").agg(
        expr("count(*) AS stored"),
        expr("count_if(feature_value IS NULL) AS null_values"),
        expr("count_if(listed IS NULL) AS unlisted"),
    )
    counts = counts.withColumn(
        "missing", letters.agg(count("*")).scalar() - expr("stored - unlisted")
    )
    return counts.withColumn("complete", expr("null_values + unlisted + missing = 0"))
