"""Versioned feature store backed by plain Parquet folders under `<root>/<version>/<output>/<snapshot>/`.

Saving an output writes a new snapshot folder, then commits it by writing a manifest. Readers use the latest committed
snapshot. A rerun therefore replaces an output atomically, an interrupted job leaves the previous snapshot readable, and
a job can read the output it is replacing. This module never deletes data; `superseded` lists what is safe to delete.

A snapshot may be incremental, storing only a delta and referencing earlier snapshots for the remaining rows.
"""

import json
import posixpath
import time
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from functools import reduce
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import StructType

from textlens.operators.joins import KeySet
from textlens.sources import files
from textlens.sources.schemas import LETTER_GROUP_KEY, KEY

MANIFEST = "manifest.json"
FEATURES = "features"
MAIN_PART = "data"
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Deltas are compacted into the base table once they reach both this count and this fraction of its size.
# This limits write amplification: each row is rewritten a few times in total instead of once per delta.
LEAST_CHANGES_TO_FOLD = 8
MIN_COMPACTION_RATIO = 0.25


def needs_compaction(sizes: Sequence[int]) -> bool:
    """Return whether to compact a table, given the size of its base layer followed by the sizes of its deltas."""
    return (
        len(sizes) > LEAST_CHANGES_TO_FOLD
        and sum(sizes[1:]) >= MIN_COMPACTION_RATIO * sizes[0]
    )


def _get_latest_rows(layers: Sequence[DataFrame], key: Sequence[str]) -> DataFrame:
    """Return each key's row from the latest layer that contains it."""
    if len(layers) == 1:
        return layers[0]
    indexed_dfs = [
        df.select(*key, struct("*").alias("row"), lit(i).alias("at"))
        for i, df in enumerate(layers)
    ]
    return (
        reduce(DataFrame.union, indexed_dfs)
        .groupBy(*key)
        .agg(max_by("row", "at").alias("row"))
        .select("row.*")
    )


@dataclass
class Snapshot:
    """A snapshot of an output: related tables and models, plus metadata on how they were produced."""

    spark: SparkSession
    path: str
    notes: dict = field(default_factory=dict)
    tables: dict = field(default_factory=dict)
    # Earlier snapshots that this one extends, oldest first, as paths relative to the output folder.
    extends: list[str] = field(default_factory=list)
    # Optional upsert key: a row replaces the row with the same key in earlier snapshots.
    key: list[str] = field(default_factory=list)
    saved_at: int | None = None

    @property
    def id(self) -> str:
        return self.path.rpartition("/")[2]

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "Snapshot | None":
        """Load the snapshot at `path`, or return None if it has not been committed."""
        try:
            return cls(
                spark,
                path,
                **json.loads(files.read_text(spark, f"{path}/{MANIFEST}") or ""),
            )
        except json.JSONDecodeError:
            return None

    def commit(self) -> None:
        self.saved_at = time.time_ns()
        manifest = {
            name: getattr(self, name)
            for name in ("notes", "tables", "extends", "key", "saved_at")
        }
        files.write_text(self.spark, self.part(MANIFEST), json.dumps(manifest))

    def part(self, name: str) -> str:
        return f"{self.path}/{name}"

    def write(
        self, df: DataFrame, part: str = MAIN_PART, partition_by: Sequence[str] = ()
    ) -> None:
        df.write.parquet(
            self.part(part), partitionBy=list(partition_by) or None, compression="zstd"
        )
        self.tables[part] = {"format": "parquet", "schema": df.schema.jsonValue()}

    def write_csv(self, df: DataFrame, part: str = MAIN_PART) -> None:
        df.write.csv(self.part(part), **CSV_OPTIONS)
        self.tables[part] = {"format": "csv", "schema": df.schema.jsonValue()}

    def schema(self, part: str = MAIN_PART) -> StructType:
        return StructType.fromJson(self.tables[part]["schema"])

    @property
    def layers(self) -> list[str]:
        """The folders that contain this snapshot's rows, oldest first."""
        folder = self.path.rpartition("/")[0]
        return [
            *(
                files.resolve_path(self.spark, f"{folder}/{rel_path}")
                for rel_path in self.extends
            ),
            self.path,
        ]

    def read_layers(self, layers: Sequence[str], part: str = MAIN_PART) -> DataFrame:
        schema = self.schema(part)
        paths = [f"{layer}/{part}" for layer in layers]
        reader = self.spark.read.schema(schema)
        if self.tables[part]["format"] == "csv":
            # The CSV reader only distinguishes "" from null when nullValue is a sentinel that matches no field.
            return reader.csv(
                paths, multiLine=True, nullValue=uuid.uuid4().hex, **CSV_OPTIONS
            )
        return reader.parquet(*paths).select(*map(quoted, schema.names))

    def read(self, part: str = MAIN_PART) -> DataFrame:
        """Read a table across all layers. When applying upserts, the base layer is only filtered, not shuffled."""
        if not self.key:
            return self.read_layers(self.layers, part)
        base_df, *delta_dfs = (self.read_layers([layer], part) for layer in self.layers)
        updated_keys = KeySet(reduce(DataFrame.union, delta_dfs).select(self.key))
        return updated_keys.others(base_df).unionByName(
            _get_latest_rows(delta_dfs, self.key)
        )


@dataclass(frozen=True)
class FeatureStore:
    """A single version of the feature store at `root`."""

    spark: SparkSession
    root: str
    version: str

    def at(self, version: str) -> "FeatureStore":
        return replace(self, version=version)

    def folder(self, name: str) -> str:
        return f"{self.root}/{self.version}/{name}"

    def _paths(self, name: str) -> list[str]:
        return [
            f"{self.folder(name)}/{child}"
            for child in files.list_folder(self.spark, self.folder(name))
        ]

    def snapshots(self, name: str) -> Iterator[Snapshot]:
        """Iterate over an output's committed snapshots, newest first."""
        return filter(
            None,
            (Snapshot.open(self.spark, path) for path in reversed(self._paths(name))),
        )

    def latest(self, name: str) -> Snapshot | None:
        return next(self.snapshots(name), None)

    def _in_use(self, name: str) -> list[Snapshot]:
        """Return the active snapshots: the output's latest, plus any that contain a feature's latest values."""
        area = name.partition("/")[0]
        feature_snapshots = (
            [snapshot for snapshot, _ in self._newest_features(area)]
            if area.endswith(FEATURES)
            else []
        )
        return [*filter(None, [self.latest(name)]), *feature_snapshots]

    def superseded(self, name: str) -> list[str]:
        """List an output's snapshot folders, committed or not, that predate the latest and that no version uses."""
        active = [
            s
            for version in files.list_folder(self.spark, self.root)
            for s in self.at(version)._in_use(name)
        ]
        referenced_ids = {
            posixpath.basename(layer)
            for snapshot in active
            for layer in snapshot.layers
        }
        latest = self.latest(name)
        older_paths = [
            path for path in self._paths(name) if latest and path < latest.path
        ]
        return [
            path
            for path in older_paths
            if posixpath.basename(path) not in referenced_ids
        ]

    @contextmanager
    def writing(
        self, name: str, after: Snapshot | None = None, **notes
    ) -> Iterator[Snapshot]:
        """Yield a new snapshot of an output and commit it if the block exits without an error.

        Pass the latest snapshot as `after`, if known, to avoid a directory listing.
        """
        existing_ids = (
            [after.id] if after else files.list_folder(self.spark, self.folder(name))
        )
        sequence_number = (
            max(
                (int(snapshot_id.partition("-")[0]) for snapshot_id in existing_ids),
                default=0,
            )
            + 1
        )
        path = f"{self.folder(name)}/{sequence_number:08d}-{uuid.uuid4().hex[:12]}"
        snapshot = Snapshot(self.spark, path, notes)
        yield snapshot
        snapshot.commit()

    def save(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = (), **notes
    ) -> DataFrame:
        """Replace a table with a new snapshot and return the saved data."""
        with self.writing(name, **notes) as snapshot:
            snapshot.write(df, partition_by=partition_by)
        return snapshot.read()

    def revise(
        self,
        name: str,
        parent: Snapshot,
        updates_df: DataFrame,
        partition_by: Sequence[str] = (),
    ) -> Snapshot:
        """Save a snapshot that upserts the letters in `updates_df` into `parent`, which may be from any store version.

        Only the delta is written. Once enough deltas accumulate, they are merged into a single layer, or into the base
        table if it needs compaction.
        """
        layers, updates_df = parent.layers, updates_df.select(parent.schema().names)
        if len(layers) > LEAST_CHANGES_TO_FOLD:
            base_df, *delta_dfs = (parent.read_layers([layer]) for layer in layers)
            should_compact = needs_compaction(
                [
                    files.get_file_count_and_size(self.spark, layer)[1]
                    for layer in layers
                ]
            )
            layers, updates_df = layers[:1], _get_latest_rows(
                [*delta_dfs, updates_df], LETTER_GROUP_KEY
            )
            if should_compact:
                layers, updates_df = [], KeySet(
                    updates_df.select(LETTER_GROUP_KEY)
                ).others(base_df).unionByName(updates_df)
        folder = files.resolve_path(self.spark, self.folder(name))
        with self.writing(name, **parent.notes | {"revised": True}) as snapshot:
            snapshot.write(updates_df, partition_by=partition_by)
            snapshot.extends = [
                posixpath.relpath(files.resolve_path(self.spark, layer), folder)
                for layer in layers
            ]
            snapshot.key = LETTER_GROUP_KEY if layers else []
        return snapshot

    def load(self, name: str) -> DataFrame:
        snapshot = self.latest(name)
        if snapshot is None:
            raise LookupError(f"store version {self.version} has no complete {name}")
        return snapshot.read()

    def save_features(
        self, group: str, features: DataFrame, area: str = FEATURES
    ) -> DataFrame:
        """Save each column other than the letter key as a feature with the same name.

        Features computed together can share one columnar table, which takes a single write and avoids a join.
        Each `area` is a separate feature namespace, and its name must end in 'features'.
        """
        return self.save(f"{area}/{quote(group, safe='')}", features)

    def _newest_features(self, area: str) -> Iterator[tuple[Snapshot, set[str]]]:
        """Yield each snapshot that contains the latest values of any features, along with those feature names."""
        groups = files.list_folder(self.spark, self.folder(area))
        snapshots = [
            snapshot
            for group in groups
            for snapshot in self.snapshots(f"{area}/{group}")
        ]
        seen = set(KEY)
        for snapshot in sorted(
            snapshots, key=lambda snapshot: snapshot.saved_at, reverse=True
        ):
            if names := set(snapshot.schema().names) - seen:
                yield snapshot, names
                seen |= names

    def holder_of(self, feature: str) -> Snapshot | None:
        """Return the snapshot that `load_features` reads `feature` from, if any."""
        return next(
            (
                snapshot
                for snapshot, names in self._newest_features(FEATURES)
                if feature in names
            ),
            None,
        )

    def load_features(self, *names: str, area: str = FEATURES) -> DataFrame:
        """Load the letter key and the latest values of each named feature, across all feature groups."""
        missing, dfs = set(names), []
        for snapshot, available in self._newest_features(area):
            if matched := missing & available:
                dfs.append(snapshot.read().select(*KEY, *map(quoted, matched)))
                missing -= matched
        if missing:
            raise LookupError(
                f"store version {self.version} lacks the features {sorted(missing)}"
            )
        return reduce(
            lambda left, right: left.join(right, LETTER_GROUP_KEY, "full"), dfs
        ).select(*KEY, *map(quoted, names))


def quoted(name: str) -> str:
    """Quote a column name with backticks so Spark treats it literally, including any dots."""
    return "`" + name.replace("`", "``") + "`"
