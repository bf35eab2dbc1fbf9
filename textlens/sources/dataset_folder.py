"""Reader for a dataset folder: `train_set.csv`, `test_set.csv` and one `<split>_set/<pk_id>.txt` per letter."""

from collections.abc import Iterator
from functools import cached_property

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnull,
    lit,
    regexp_extract,
    struct,
    to_csv,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from textlens.operators.summation import slices
from textlens.session import checkpoint, core_count
from textlens.sources import files
from textlens.sources.schemas import (
    LETTER_GROUP_KEY,
    KEY,
    LISTING_SCHEMA,
    LISTING_FIELDS,
    SPLITS,
)
from textlens.sources.tables import ParquetTables

# RFC 4180: quotes are escaped by doubling, and a quoted field may span lines.
CSV_DIALECT = {"header": True, "multiLine": True, "escape": '"'}
FILE_NAME_PATTERN = r"/(train|test)_set/(0|-?[1-9][0-9]*)\.txt$"
FILE_CONTENT_SCHEMA = pa.schema(
    {"modified_at": pa.timestamp("us", "UTC"), "content": pa.binary()}
)
FILES_PER_TASK = 20_000
FILES_PER_BATCH = 500


class DatasetFolder(ParquetTables):
    """Reader for a dataset folder, which may also contain auxiliary Parquet tables such as the stop words."""

    def _csv(self, split: str, **options) -> DataFrame:
        return self.spark.read.csv(
            f"{self.folder}/{split}_set.csv", **CSV_DIALECT, **options
        )

    def check_schemas(self) -> None:
        """Raise ValueError unless both listings have the expected header."""
        expected_columns = ["pk_id", *LISTING_FIELDS]
        for split in SPLITS:
            header = self._csv(split).columns
            if header != expected_columns:
                raise ValueError(
                    f"{split}_set.csv should have the columns {expected_columns}, has {header}"
                )

    @cached_property
    def _parsed_rows(self) -> DataFrame:
        schema = f"{LISTING_SCHEMA}, unparsed string"
        train_df, test_df = (
            self._csv(
                split, schema=schema, columnNameOfCorruptRecord="unparsed"
            ).withColumn("split", lit(split))
            for split in SPLITS
        )
        # CSV column pruning hides parse errors in unused columns, so the malformed check references every column.
        csv_row = to_csv(struct("pk_id", *LISTING_FIELDS))
        null_id_row = when(isnull("pk_id"), csv_row)
        return checkpoint(
            train_df.unionByName(test_df).withColumn(
                "malformed", coalesce("unparsed", null_id_row)
            )
        )

    def listings(self) -> DataFrame:
        """Return the well-formed rows of both listings. Empty fields are read as null."""
        return self._parsed_rows.where("malformed IS NULL").select(
            *KEY, *LISTING_FIELDS
        )

    def malformed_rows(self) -> DataFrame:
        """Return listing rows with a missing or non-integer ID, or with the wrong number of fields."""
        return self._parsed_rows.where("malformed IS NOT NULL").select(
            "split", col("malformed").alias("row")
        )

    def fingerprint(self) -> str:
        """Fingerprint the listings and the text folders' mtimes. In-place edits to a text file are not detected."""
        listings_hash = files.fingerprint(
            self.spark, [f"{self.folder}/{split}_set.csv" for split in SPLITS]
        )
        folder_mtimes = [
            files.modified_at(self.spark, f"{self.folder}/{split}_set")
            for split in SPLITS
        ]
        return f"{self.folder}@{listings_hash}{folder_mtimes}"

    def with_files(self, letters_df: DataFrame) -> DataFrame:
        """Add each file's `modified_at` and full `body` (null if not valid UTF-8), dropping letters without a file.

        Tasks open the files by path with pyarrow, which avoids a directory listing regardless of the file count.
        """
        uri = files.to_absolute_uri(self.spark, self.folder).replace(
            "s3a://", "s3://", 1
        )

        def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fs, root = FileSystem.from_uri(uri)

            def read_bytes(path: str) -> bytes:
                with fs.open_input_stream(path, compression=None) as stream:
                    return stream.read()

            for batch in slices(batches, FILES_PER_BATCH):
                paths = [
                    f"{root}/{key['split']}_set/{key['pk_id']}.txt"
                    for key in batch.select(KEY).to_pylist()
                ]
                infos = fs.get_file_info(paths)
                rows = [
                    {"modified_at": info.mtime, "content": read_bytes(info.path)}
                    for info in infos
                    if info.is_file
                ]
                matched_batch = batch.filter([info.is_file for info in infos])
                columns = [
                    *matched_batch.columns,
                    *pa.RecordBatch.from_pylist(rows, FILE_CONTENT_SCHEMA).columns,
                ]
                yield pa.record_batch(
                    columns, [*batch.schema.names, *FILE_CONTENT_SCHEMA.names]
                )

        checkpointed_df = checkpoint(letters_df)
        num_partitions = max(
            core_count(self.spark), checkpointed_df.count() // FILES_PER_TASK
        )
        schema = StructType(
            [*checkpointed_df.schema, *from_arrow_schema(FILE_CONTENT_SCHEMA)]
        )
        files_df = checkpointed_df.repartition(
            num_partitions, *LETTER_GROUP_KEY
        ).mapInArrow(read_files, schema)
        # Hint a sort-merge join: Spark's size estimate ignores the file contents, so it would broadcast them.
        return (
            files_df.withColumn("body", expr("try_validate_utf8(string(content))"))
            .drop("content")
            .hint("merge")
        )

    def files_of(self, keys_df: DataFrame) -> DataFrame:
        """Read the files for the given letter keys."""
        files_df = self.with_files(keys_df.select(KEY).distinct())
        return files_df.selectExpr(
            *KEY, "string(NULL) AS master_tree", "modified_at", "body"
        )

    def letter_files(self) -> DataFrame:
        """Read all text files. Finding those missing from the CSVs requires a single-process directory listing."""
        folders = [
            path
            for split in SPLITS
            if files.exists(self.spark, path := f"{self.folder}/{split}_set")
        ]
        file_keys_df = self.spark.read.load(
            folders, format="binaryFile", pathGlobFilter="*.txt"
        ).select(
            regexp_extract("path", FILE_NAME_PATTERN, 1).alias("split"),
            regexp_extract("path", FILE_NAME_PATTERN, 2)
            .try_cast("bigint")
            .alias("pk_id"),
        )
        # Spark skips zero-byte files, so always look up the keys from the listings as well.
        return self.files_of(
            file_keys_df.where("pk_id IS NOT NULL").union(self.listings().select(KEY))
        )


def open_input(spark: SparkSession, folder: str) -> ParquetTables:
    """Return the reader that matches the layout of `folder`."""
    reader_cls = (
        DatasetFolder
        if files.exists(spark, f"{folder}/train_set.csv")
        else ParquetTables
    )
    return reader_cls(spark, folder)
