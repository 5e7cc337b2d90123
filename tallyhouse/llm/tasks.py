"""Spark execution helpers for the operators: Arrow UDFs over size-bounded slices, and checkpoints between shuffles."""

import io
import threading
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    desc,
    isnull,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from tallyhouse.functions.columns import ColumnOrName
from tallyhouse.llm.arrays import lengths_to_offsets, run_offsets
from tallyhouse.llm.workers import enter_stage
from tallyhouse.runtime import persistent_folder, checkpoint_to_parquet
from tallyhouse.sources.files import Folder

Batches = Iterator[pa.RecordBatch]

# Bytes of text processed at a time, sized so that intermediate arrays roughly fit in the CPU cache.
SLICE_BYTES = 1 << 19

KEY_TYPE = "struct<unnamed: boolean, doc_id: bigint, version: bigint>"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ship_lock = threading.Lock()
_shipped_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def sanitize_text(text: ColumnOrName = "text") -> Column:
    """Coerce a text column to valid UTF-8 and replace nulls with empty strings."""
    return coalesce(make_valid_utf8(text), lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select the operators' input columns: ``doc_id`` as bigint and sanitized ``text``."""
    return docs.select(col("doc_id").cast("bigint"), sanitize_text().alias("text"))


def document_key() -> Column:
    """Build a key that identifies and orders documents even if ids are null or duplicated. Null ids sort last."""
    # Cast to the type the key has once persisted. Otherwise a join would add its own cast and an extra shuffle.
    return struct(isnull("doc_id"), "doc_id", xxhash64("text")).cast(KEY_TYPE)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run ``func`` with ``mapInArrow``, making this package available on the executors."""

    def process_batches(batches: Batches) -> Batches:
        enter_stage(TaskContext.get().stageId())
        return func(batches)

    _ship_library(df.sparkSession)
    return df.mapInArrow(process_batches, schema)


def apply_to_values(
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    values: Column,
    size: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` as a scalar Arrow UDF to non-null string or binary values, about ``size`` bytes at a time."""

    def process_slices(batch: pa.Array) -> pa.Array:
        enter_stage(TaskContext.get().stageId())
        return pa.concat_arrays(
            [func(batch[start:end]) for start, end in _slice_bounds(batch, size)]
        )

    _ship_library(SparkSession.active())
    # Mark the UDF nondeterministic so the optimizer does not duplicate it into every filter that reads its result.
    return arrow_udf(process_slices, result_type).asNondeterministic()(values)


def apply_to_texts(
    func: Callable[[pa.Array], pa.Array], result_type: str, size: int = SLICE_BYTES
) -> Column:
    """Call ``apply_to_values`` on the sanitized ``text`` column."""
    return apply_to_values(func, result_type, sanitize_text(), size)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES
) -> Batches:
    """Split batches into slices with about ``size`` bytes of ``column`` each. Values are never split."""
    for batch in batches:
        for start, end in _slice_bounds(batch[column], size):
            yield batch[start:end]


def rebatch_by_group(batches: Iterable[pa.RecordBatch], *keys: str) -> Batches:
    """Rebatch rows sorted by numeric ``keys`` so that no group spans two batches. The caller must bound group sizes."""
    pending = None
    for batch in batches:
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        if last_group_start := int(
            run_offsets(*(pending[key].to_numpy() for key in keys))[-2]
        ):
            yield pending[:last_group_start]
            pending = pending[last_group_start:]
    if pending is not None:
        yield pending


def materialize_step(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage and have Spark clean up the upstream shuffle files immediately."""
    conf = df.sparkSession.conf
    if conf.get(_SHUFFLE_CLEANUP_CONF) == "true":
        return checkpoint_to_parquet(df)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return checkpoint_to_parquet(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, "false")


def bounded_sample(
    df: DataFrame, size: int, sample_key: Column, population: int
) -> pa.Table:
    """Sample up to ``size`` of about ``population`` rows by lowest 64-bit ``sample_key``, regardless of partitioning.

    A prefilter keeps slightly more rows than needed, so the sort does not receive ``size`` rows from every task.
    """
    fraction = (1.2 * size + 100) / max(population, 1)
    keyed_df = df.withColumn("_lot", sample_key)
    candidates_df = (
        keyed_df
        if fraction >= 1
        else keyed_df.filter(col("_lot") < int((fraction - 0.5) * 2**64))
    )
    return (
        candidates_df.orderBy("_lot", *df.columns)
        .limit(size)
        .drop("_lot")
        .toArrow()
        .combine_chunks()
    )


def most_frequent(counts: DataFrame, size: int) -> pa.Table:
    """Return the top ``size`` rows of materialized ``counts`` by descending ``n``, breaking ties by the other columns.

    A histogram of the counts, with fewer than ``sqrt(2 * sum(n))`` rows, is used to drop the long tail before sorting.
    """
    min_count, rows_covered = 0, 0
    for n, num_rows in sorted(counts.groupBy("n").count().collect(), reverse=True):
        if rows_covered < size:
            min_count = n
            rows_covered = rows_covered + num_rows
    return (
        counts.filter(col("n") >= min_count)
        .orderBy(desc("n"), *counts.columns)
        .limit(size)
        .toArrow()
    )


def _slice_bounds(values: pa.Array, size: int) -> Iterator[tuple[int, int]]:
    starts = lengths_to_offsets(pc.binary_length(values).to_numpy())[:-1]
    return pairwise(run_offsets(starts // size).tolist())


def _ship_library(spark: SparkSession) -> None:
    """Ship this package to the executors once per SparkContext, so it does not need to be installed there."""
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts:
            return
        package_dir = Path(__file__).parents[1]
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        # Keep the archive outside the scratch space, which a run may release while new executors are still starting.
        folder = Folder(spark, f"{persistent_folder(spark)}/code")
        folder.create("tallyhouse-code.zip", zip_buffer.getvalue())
        spark.sparkContext.addPyFile(f"{folder.path}/tallyhouse-code.zip")
        _shipped_contexts.add(spark.sparkContext)
