"""Stage output caching: build an output only if it is not already in the store."""

import logging
import threading
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from textlens.config import Config
from textlens.session import scratch_folder
from textlens.sources.store import FeatureStore, Snapshot

log = logging.getLogger(__name__)

EVERYTHING = [""]


def open_store(spark: SparkSession, config: Config) -> FeatureStore:
    return FeatureStore(
        spark,
        (config.store_root or scratch_folder(spark)).rstrip("/"),
        config.store_version,
    )


def describe_lineage(dependencies: Sequence) -> list[str]:
    """Serialize an output's dependencies (parameters and upstream snapshots) for its manifest."""
    return [dep.id if isinstance(dep, Snapshot) else str(dep) for dep in dependencies]


class Stages:
    """Manages the persisted stage outputs of a single job.

    An output is reused if it is complete and its dependencies are unchanged, so an interrupted job resumes where it
    stopped and a changed parameter or input rebuilds only downstream stages. Outputs whose names match a prefix in
    `rebuild` are the job's own results and are always rebuilt.
    """

    def __init__(self, store: FeatureStore, retries: int, rebuild: Sequence[str] = ()):
        self.store = store
        self.retries = retries
        self.rebuild = tuple(rebuild)
        self.actions: dict[str, str] = {}
        self._finished: dict[str, Snapshot] = {}
        self._locks: dict[str, threading.Lock] = {}

    def find(self, name: str, dependencies: Sequence) -> Snapshot | None:
        """Return a reusable snapshot of the output, or None if it needs to be built."""
        if name in self._finished:
            return self._finished[name]
        latest = None if name.startswith(self.rebuild) else self.store.latest(name)
        return (
            latest
            if latest and latest.notes.get("basis") == describe_lineage(dependencies)
            else None
        )

    def ensure(
        self, name: str, dependencies: Sequence, build: Callable[[Snapshot], object]
    ) -> Snapshot:
        """Return the output's snapshot, calling `build` to write a new one if needed. Thread-safe."""
        with self._locks.setdefault(name, threading.Lock()):
            if name not in self._finished:
                cached = self.find(name, dependencies)
                self._finished[name] = cached or self._build(
                    name, dependencies, build, self.retries
                )
                self.actions[name] = "reused" if cached else "built"
                log.info("%s %s", self.actions[name], self._finished[name].path)
            return self._finished[name]

    def _build(
        self,
        name: str,
        dependencies: Sequence,
        build: Callable[[Snapshot], object],
        retries: int,
    ) -> Snapshot:
        try:
            with self.store.writing(
                name, basis=describe_lineage(dependencies)
            ) as snapshot:
                build(snapshot)
            return snapshot
        except Exception as error:
            if retries == 0:
                raise
            log.warning("building %s failed and is tried again: %s", name, error)
        return self._build(name, dependencies, build, retries - 1)
