"""Spark session setup and the checkpointing and concurrency helpers shared by all jobs."""

import threading
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Lets a task write both split partitions concurrently, avoiding a sort of the bodies or vectors.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Jobs reuse the same few hundred plans; caching the generated code also preserves its JIT optimizations.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column costs more than query planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

CONCURRENT_JOBS = 8
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4_000_000
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class _PicklableLock(threading.Condition):
    """A picklable lock, needed because serializing a class for a task also captures the globals its methods use."""

    def __reduce__(self):
        return type(self), ()


_settings_lock = _PicklableLock()


def start_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. Any other classic (non-Connect) session also works."""
    builder = SparkSession.builder.appName("textlens").config(
        map=SESSION_SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def core_count(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def use_small_batches(spark: SparkSession) -> None:
    """Lower the Arrow batch size limit, unless the user has already set it.

    Spark's default suits narrow rows; with text, the JVM and the Python worker would each hold several copies of a
    64 MB batch. Queries are evaluated lazily, so the setting must remain on the session.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def shared_folder(spark: SparkSession) -> str:
    """Return the directory for checkpoints and temporary stores, which is accessible to all executors.

    Uses `spark.checkpoint.dir`, falling back to the context's checkpoint directory, then to a warehouse subdirectory.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        folder = (
            f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/textlens-scratch"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def scratch_folder(spark: SparkSession) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/textlens-{uuid.uuid4().hex}"


@contextmanager
def settings_in_force(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override session settings, for objects that capture them on creation. Restore them on exit."""
    with _settings_lock:
        previous_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def with_shuffle_cleanup(rows: DataFrame) -> DataFrame:
    """Return `rows` for a single action, after which shuffle files are removed without waiting for GC."""
    with settings_in_force(rows.sparkSession, SHUFFLE_CLEANUP_SETTINGS):
        return rows.select("*")


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory, so the result survives executor loss.

    The shuffle files are no longer needed and are removed immediately, so a multi-step job only needs as much disk
    space as its largest step.
    """
    shared_folder(rows.sparkSession)
    return with_shuffle_cleanup(rows).checkpoint()


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], Result]],
    max_workers: int = CONCURRENT_JOBS,
) -> list[Result]:
    """Run independent Spark actions concurrently, so straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
