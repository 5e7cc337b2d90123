"""Runtime utilities for jobs: shared storage, reliable checkpoints, size thresholds and concurrency."""

import re
import tempfile
import threading
import uuid
import weakref
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from tallyhouse.functions.columns import ColumnOrName
from tallyhouse.sources.files import Folder

T = TypeVar("T")

# Config keys for the maximum number of narrow rows to broadcast, and to process in a single task.
BROADCAST_ROWS = "spark.tallyhouse.broadcastRows"
SINGLE_TASK_ROWS = "spark.tallyhouse.singleTaskRows"
# Config key for the minimum width of the id range in each partition of a stored table.
PARTITION_IDS = "spark.tallyhouse.partitionIds"
# Config key for the maximum split size, in bytes, of a task that has to sort its input.
SORTED_SPLIT_BYTES = "spark.tallyhouse.sortedSplitBytes"
# Config key for the target rows per task when shuffled rows must be held in memory.
TASK_ROWS = "spark.tallyhouse.taskRows"
_DEFAULT_LIMITS = {
    BROADCAST_ROWS: 1_000_000,
    SINGLE_TASK_ROWS: 250_000,
    PARTITION_IDS: 4_000_000,
    SORTED_SPLIT_BYTES: 20_000_000,
    TASK_ROWS: 500_000,
}

_SPLIT_BYTES = "spark.sql.files.maxPartitionBytes"

# Parquet v2 bit-packs integers, whereas v1 uses eight bytes per value.
_COMPACT_PARQUET = {"compression": "zstd", "parquet.writer.version": "v2"}

_split_size_lock = threading.Lock()
_materialized_frames: weakref.WeakSet[DataFrame] = weakref.WeakSet()
_persistent_folders: weakref.WeakKeyDictionary[SparkContext, str] = (
    weakref.WeakKeyDictionary()
)


def shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a session that runs on a single machine may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    if checkpoint_dir := sc.getCheckpointDir():
        return checkpoint_dir
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not configured_dir and not sc.master.startswith("local"):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="tallyhouse-"))
    return sc.getCheckpointDir()


def persistent_folder(spark: SparkSession) -> str:
    """Return the shared directory in use before any ``scratch_space``, for files that must persist after a run."""
    return _persistent_folders.setdefault(spark.sparkContext, shared_folder(spark))


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Use a temporary directory for a run's checkpoints, scratch tables and trial outputs, and delete it on exit.

    Results not written to a target are unreadable afterwards. An application supports only one such run at a time.
    """
    sc = spark.sparkContext
    persistent_dir = persistent_folder(spark)
    with Folder(spark, persistent_dir).temporary() as scratch_dir:
        sc.setCheckpointDir(scratch_dir)
        try:
            yield
        finally:
            sc.setCheckpointDir(persistent_dir)


def target_folder(spark: SparkSession, target: str | None) -> str:
    """Return a job's output path: ``target``, or a new path under the shared directory for a trial run."""
    return (
        str(target).rstrip("/")
        if target
        else f"{shared_folder(spark)}/output-{uuid.uuid4().hex}"
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory to survive executor loss, unless already materialized."""
    if rows not in _materialized_frames:
        shared_folder(rows.sparkSession)
        rows = rows.checkpoint()
        _materialized_frames.add(rows)
    return rows


def checkpoint_to_parquet(rows: DataFrame, *, compact: bool = False) -> DataFrame:
    """Like ``checkpoint``, but for large results: Parquet is much smaller and supports column pruning.

    ``compact`` trades encoding time for size, which pays off for rows with many numeric values.
    """
    if rows not in _materialized_frames:
        path = f"{shared_folder(rows.sparkSession)}/scratch-{uuid.uuid4().hex}"
        rows.write.options(**_COMPACT_PARQUET if compact else {}).parquet(path)
        rows = rows.sparkSession.read.schema(rows.schema).parquet(path)
        _materialized_frames.add(rows)
    return rows


def select_materialized(rows: DataFrame, *expressions: str) -> DataFrame:
    """Select cheap ``expressions``. If ``rows`` is materialized, mark the result as materialized to avoid a copy."""
    projected_df = rows.selectExpr(*expressions)
    if rows in _materialized_frames:
        _materialized_frames.add(projected_df)
    return projected_df


def fits_one_task(spark: SparkSession, row_count: int) -> bool:
    """Return whether ``row_count`` narrow rows are within the single-task threshold."""
    return row_count <= limit(spark, SINGLE_TASK_ROWS)


def fits_broadcast(spark: SparkSession, row_count: int) -> bool:
    """Return whether ``row_count`` narrow rows are within the broadcast threshold."""
    return row_count <= limit(spark, BROADCAST_ROWS)


def broadcast_if_small(rows: DataFrame, row_count: int | None = None) -> DataFrame:
    """Prepare narrow ``rows`` as the lookup side of a join whose other side may be skewed.

    Small inputs are broadcast. Large ones are checkpointed, because AQE splits skewed partitions only if both sides
    come directly from a shuffle, which an aggregate's output does not. Rows are counted if ``row_count`` is omitted.
    """
    if row_count is None:
        rows = checkpoint(rows)
        row_count = rows.count()
    return (
        broadcast(rows)
        if fits_broadcast(rows.sparkSession, row_count)
        else checkpoint(rows)
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def task_count(spark: SparkSession, row_count: int) -> int:
    """Return the shuffle partition count, increased if needed to keep rows per task within ``TASK_ROWS``."""
    return max(shuffle_partitions(spark), -(-row_count // limit(spark, TASK_ROWS)))


def spread(rows: DataFrame, *keys: ColumnOrName, row_count: int = 0) -> DataFrame:
    """Repartition ``rows`` across all tasks before a fan-out, using more partitions if ``row_count`` requires it.

    The partition count is explicit because AQE would coalesce partitions based on their size before the fan-out.
    """
    return rows.repartition(task_count(rows.sparkSession, row_count), *keys)


def repartition_by_range(
    rows: DataFrame, *keys: ColumnOrName, row_count: int
) -> DataFrame:
    """Like ``spread``, but range-partition by ``keys``. Use materialized rows, as sampling the bounds adds a scan.

    Rows with the same first key are colocated. The remaining keys split them only if they are too many for one task.
    """
    return rows.repartitionByRange(task_count(rows.sparkSession, row_count), *keys)


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Cap the input split size so tasks can sort in memory, where rows take over ten times their Parquet size.

    The change is temporary and session-wide; no report depends on it. With concurrent threads, the first applies it.
    """
    max_bytes = limit(spark, SORTED_SPLIT_BYTES)
    with _split_size_lock:
        original_size = spark.conf.get(_SPLIT_BYTES)
        number, unit = re.match(r"\s*(\d+)([kmgtp]?)", original_size.lower()).groups()
        if too_large := int(number) * 1024 ** "bkmgtp".index(unit) > max_bytes:
            spark.conf.set(_SPLIT_BYTES, max_bytes)
    try:
        yield
    finally:
        if too_large:
            spark.conf.set(_SPLIT_BYTES, original_size)


def run_concurrently(spark: SparkSession, *steps: Callable[[], T]) -> list[T]:
    """Run independent steps concurrently in the caller's job group, and return their results in order."""
    shared_folder(spark)
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def limit(spark: SparkSession, config_key: str) -> int:
    """Return the session's value for one of the library's size limits, or its default."""
    return int(spark.conf.get(config_key, str(_DEFAULT_LIMITS[config_key])))
