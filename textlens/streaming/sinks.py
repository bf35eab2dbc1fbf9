"""Streaming sink that appends micro-batches to a feature store table with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from textlens.sources import files
from textlens.sources.store import FeatureStore, needs_compaction

BatchTransform = Callable[[DataFrame], DataFrame]


def unchanged(rows: DataFrame) -> DataFrame:
    return rows


class BatchTable:
    """A sink table that applies the `rows` transform to each micro-batch before writing it.

    For tables with one row per key, `combine` merges rows across batches. It is applied at read time (merge-on-read),
    so the table is up to date after every batch even though only that batch was written.
    """

    def __init__(
        self,
        store: FeatureStore,
        name: str,
        rows: BatchTransform,
        combine: BatchTransform = unchanged,
    ):
        self.store = store
        self.name = name
        self.rows = rows
        self.combine = combine
        self._latest = store.latest(name)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Append a batch idempotently, skipping it if already committed (e.g. when replayed after a restart)."""
        latest = self._latest
        if latest and latest.notes["batch_id"] >= batch_id:
            return
        output_df = self.rows(batch)
        parent_ids, layer_sizes = (
            ([*latest.extends, latest.id], latest.notes["sizes"])
            if latest
            else ([], [])
        )
        if needs_compaction(layer_sizes):
            output_df = self.combine(latest.read().unionByName(output_df))
            parent_ids = []
            layer_sizes = []
        with self.store.writing(self.name, after=latest, batch_id=batch_id) as snapshot:
            snapshot.write(output_df)
            _, size = files.get_file_count_and_size(self.store.spark, snapshot.path)
            snapshot.extends, snapshot.notes["sizes"] = parent_ids, [*layer_sizes, size]
        self._latest = snapshot

    def read(self) -> DataFrame | None:
        """Return the table as of the last committed batch, or None if no batch has been committed."""
        latest = self.store.latest(self.name)
        return self.combine(latest.read()) if latest else None
