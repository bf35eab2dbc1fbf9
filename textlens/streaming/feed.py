"""Read the arrivals feed as a stream and write it to sink tables."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from textlens.config import StreamConfig
from textlens.session import run_concurrently, settings_in_force
from textlens.sources import files
from textlens.sources.schemas import TABLE_SCHEMAS
from textlens.sources.tables import ParquetTables
from textlens.streaming.sinks import BatchTable

# Duplicates can arrive arbitrarily late, so every ID stays in state. RocksDB keeps that state on disk, off the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_feed(spark: SparkSession, data_dir: str, config: StreamConfig) -> DataFrame:
    """Return the arrivals as a streaming DataFrame, including duplicates."""
    path = config.folder or ParquetTables(spark, data_dir).path("letter_arrivals")
    reader = spark.readStream.schema(TABLE_SCHEMAS["letter_arrivals"]).option(
        "maxFilesPerTrigger", config.files_per_batch
    )
    if files.is_folder(spark, path):
        return reader.parquet(path)
    folder, _, file_name = path.rpartition("/")
    return reader.parquet(folder, pathGlobFilter=file_name)


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        _, first_indices = np.unique(batch["arrival_id"], return_index=True)
        yield batch.take(first_indices)


def _deduplicate_arrivals(arrivals_df: DataFrame) -> DataFrame:
    """Deduplicate by `arrival_id`, map-side first because streaming dropDuplicates shuffles every duplicate."""
    return arrivals_df.mapInArrow(
        _deduplicate_batches, arrivals_df.schema
    ).dropDuplicates(["arrival_id"])


def run_stream(
    arrivals_df: DataFrame,
    config: StreamConfig,
    sink: BatchTable,
    *extra_sinks: BatchTable,
) -> DataFrame:
    """Pass each arrival to every sink exactly once, even if it is duplicated or late, and return the rows of `sink`.

    The checkpoint is kept in the same store as `sink`, so a later call resumes where this one stopped or failed.
    """
    spark = arrivals_df.sparkSession

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Consume the whole batch to commit its deduplication state, even if every sink then skips it.
        batch.persist().count()
        try:
            run_concurrently(
                spark,
                [
                    partial(table.apply, batch, batch_id)
                    for table in (sink, *extra_sinks)
                ],
            )
        finally:
            batch.unpersist()

    trigger = (
        {"processingTime": config.interval}
        if config.interval
        else {"availableNow": True}
    )
    writer = (
        _deduplicate_arrivals(arrivals_df)
        .writeStream.foreachBatch(write_batch)
        .trigger(**trigger)
    )
    shuffle_settings = (
        {"spark.sql.shuffle.partitions": str(config.state_partitions)}
        if config.state_partitions
        else {}
    )
    with settings_in_force(spark, STATE_SETTINGS | shuffle_settings):
        query = writer.start(
            checkpointLocation=sink.store.folder(f"progress/{sink.name}")
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    result_df = sink.read()
    return (
        sink.rows(spark.createDataFrame([], arrivals_df.schema))
        if result_df is None
        else result_df
    )
