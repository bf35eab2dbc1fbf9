"""Reader for Parquet input tables, each stored as a `<name>.parquet` file or folder in one data folder."""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, lower
from pyspark.sql.types import StructType

from textlens.operators.bounded import collect_at_most
from textlens.session import core_count
from textlens.sources import files
from textlens.sources.schemas import (
    LETTER_GROUP_KEY,
    KEY,
    LISTING_FIELDS,
    SPLITS,
    TABLE_SCHEMAS,
)

# Spark's default input partition size.
BYTES_PER_TASK = 128 * 2**20
# Manually maintained lists are compiled into column expressions, which scales to this many entries.
MAX_LIST_ENTRIES = 100_000
LETTER_TABLES = ("train_set", "test_set", "letter_files")


class ParquetTables:
    """Reader for the input tables in a data folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self.path(name))

    def _spread(self, name: str, df: DataFrame, key: list[str]) -> DataFrame:
        """Repartition a text table by `key` if it is too small to produce an input partition for every core."""
        num_cores = core_count(self.spark)
        num_files, size = files.get_file_count_and_size(self.spark, self.path(name))
        return (
            df.repartition(num_cores, *key)
            if num_files < num_cores and size < num_cores * BYTES_PER_TASK
            else df
        )

    def check_schemas(self) -> None:
        """Raise ValueError if a listing or text table has a missing column or a column of the wrong type."""
        for name in LETTER_TABLES:
            dtypes = dict(self.spark.read.parquet(self.path(name)).dtypes)
            for field in StructType.fromDDL(TABLE_SCHEMAS[name]):
                expected = field.dataType.simpleString()
                if dtypes.get(field.name) != expected:
                    raise ValueError(
                        f"{name}.{field.name} should be {expected}, is {dtypes.get(field.name, 'missing')}"
                    )

    def listings(self) -> DataFrame:
        """Return the union of the train and test listings, with a `split` column."""
        train_df, test_df = (
            self.table(f"{split}_set").withColumn("split", lit(split))
            for split in SPLITS
        )
        return train_df.unionByName(test_df).select(*KEY, *LISTING_FIELDS)

    def letter_files(self) -> DataFrame:
        return self._spread(
            "letter_files", self.table("letter_files"), LETTER_GROUP_KEY
        )

    def files_of(self, keys_df: DataFrame) -> DataFrame:
        """Return all letter files, a superset of those requested, since a key lookup would need a full scan anyway."""
        return self.letter_files()

    def fingerprint(self) -> str:
        """Return a fingerprint that changes whenever a listing or text changes."""
        return f"{self.folder}@{files.fingerprint(self.spark, [self.path(name) for name in LETTER_TABLES])}"

    def readable_arrivals(self) -> DataFrame:
        """Return arrivals with a non-null body, deduplicated by `arrival_id`."""
        arrivals_df = (
            self.table("letter_arrivals")
            .where("body IS NOT NULL")
            .dropDuplicates(["arrival_id"])
        )
        return self._spread("letter_arrivals", arrivals_df, ["arrival_id"])

    def stop_words(self, language: str) -> list[str]:
        """Return the stop words for `language`, falling back to Spark's defaults if the table doesn't exist."""
        if not files.exists(self.spark, self.path("stop_words")):
            return sorted(StopWordsRemover.loadDefaultStopWords(language))
        words_df = (
            self.table("stop_words").where(col("lang") == language).select("word")
        )
        return sorted(
            {
                row.word
                for row in collect_at_most(words_df, MAX_LIST_ENTRIES, "stop words")
            }
        )

    def phrase_lists(self) -> dict[str, list[str]]:
        """Return analyst-defined phrases by feature name, lowercased and deduplicated, skipping null or empty ones."""
        phrases_df = (
            self.table("flag_phrases").select("feature", lower("phrase")).distinct()
        )
        phrases_by_feature = {}
        for feature, phrase in collect_at_most(phrases_df, MAX_LIST_ENTRIES, "phrases"):
            phrases_by_feature.setdefault(feature, []).extend(
                [phrase] if phrase else []
            )
        return phrases_by_feature
