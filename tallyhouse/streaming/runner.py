"""Streaming table reads and exactly-once micro-batch writes."""

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyhouse.runtime import checkpoint_to_parquet
from tallyhouse.sources.schema import SCHEMAS
from tallyhouse.sources.tables import Partitioning, StoredTable

_BATCH_COLUMN = "batch"

# State is unbounded without a watermark, so keep it on disk in RocksDB and upload only each batch's changelog.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_query_start_lock = threading.Lock()


@dataclass(frozen=True)
class MicroBatch:
    """Reads and idempotently writes the tables under ``target`` for one micro-batch.

    Spark replays interrupted batches. Each table commits the latest batch ID together with its rows, so a replay
    writes only to the tables that have not yet committed the batch. Tables that grow with the stream are
    range-partitioned by an ID column, and a batch reads and writes only the partitions it affects.
    """

    spark: SparkSession
    target: str
    number: int

    def table(self, table_name: str) -> StoredTable:
        """Return the current version of the table."""
        return StoredTable(self.spark, self.target, table_name)

    def stored(self, table_name: str, keys_df: DataFrame) -> DataFrame | None:
        """Return the stored rows matching ``keys_df``, or None if the table does not exist."""
        table = self.table(table_name)
        if not table.exists:
            return None
        pruned_df = table.read(table.partitions_of(keys_df)).drop(_BATCH_COLUMN)
        return pruned_df.join(keys_df.distinct(), keys_df.columns, "left_semi")

    def store(
        self,
        table_name: str,
        df: DataFrame,
        key: Sequence[str] = (),
        ranged_by: str | None = None,
    ) -> StoredTable:
        """Append ``df`` to a table or, given a ``key``, upsert it by replacing all existing rows with matching keys.

        ``ranged_by`` is the ID column used for range partitioning. The first rows written determine the range width.
        """
        table = self.table(table_name)
        if not table.exists or table.notes["batch"] < self.number:
            return self._with_rows(table, df, list(key), ranged_by)
        if table.notes["batch"] > self.number:
            raise RuntimeError(
                f"Table {table_name} is ahead of its stream's checkpoint; start over with a new target."
            )
        # Stateful operators commit a batch only after its output has been consumed.
        df.write.format("noop").mode("append").save()
        return table

    def store_and_read(
        self,
        table_name: str,
        df: DataFrame,
        key: Sequence[str] = (),
        ranged_by: str | None = None,
    ) -> DataFrame:
        """Write like ``store`` and return this batch's rows as originally committed, even on replay."""
        table = self.store(
            table_name,
            df.withColumn(_BATCH_COLUMN, lit(self.number).cast("bigint")),
            key,
            ranged_by,
        )
        return (
            table.read_last_write()
            .filter(col(_BATCH_COLUMN) == self.number)
            .drop(_BATCH_COLUMN)
        )

    def _with_rows(
        self, table: StoredTable, df: DataFrame, key: list[str], ranged_by: str | None
    ) -> StoredTable:
        if not table.exists or not table.folders:
            df = checkpoint_to_parquet(df) if ranged_by else df
            partitioning = (
                Partitioning.by_id_range(df, ranged_by) if ranged_by else None
            )
            return table.replace(df, partitioning=partitioning, batch=self.number)
        if not key:
            return table.append(df, batch=self.number)
        df = checkpoint_to_parquet(df)
        affected_partitions = table.partitions_of(df)
        unchanged_df = table.read(affected_partitions).join(df, key, "left_anti")
        return table.rewrite(
            affected_partitions, unchanged_df.unionByName(df), batch=self.number
        )


def read_stream(
    spark: SparkSession,
    source: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read ``<source>/<table_name>.parquet``, a single file or a growing directory, as a stream."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source accepts a single file only if the path is a glob pattern.
    return reader.parquet(f"{source}/{{{table_name}.parquet}}")


def run_stream_to_table(
    stream: DataFrame,
    target: str,
    table_name: str,
    key: Sequence[str] = (),
    ranged_by: str | None = None,
    on_batch: Callable[[DataFrame, MicroBatch], object] | None = None,
) -> DataFrame:
    """Run ``stream`` over all available files and return the contents of the output table.

    Each batch's updated rows are passed to ``on_batch``, which defaults to ``MicroBatch.store`` with ``key`` and
    ``ranged_by``. Offsets and state are checkpointed alongside the table, so the next run resumes from them.
    """
    spark = stream.sparkSession
    on_batch = on_batch or (
        lambda df, batch: batch.store(table_name, df, key, ranged_by)
    )
    writer = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{target}/{table_name}/stream")
        .trigger(availableNow=True)
        .foreachBatch(
            lambda df, batch_id: on_batch(
                df, MicroBatch(df.sparkSession, target, batch_id)
            )
        )
    )
    with _use_state_store_settings(spark):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()

    if not StoredTable(spark, target, table_name).exists:
        on_batch(
            spark.createDataFrame([], stream.schema), MicroBatch(spark, target, -1)
        )
    return StoredTable(spark, target, table_name).read()


@contextmanager
def _use_state_store_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs while a starting query copies the session config."""
    with _query_start_lock:
        unset_settings = [
            setting
            for setting in _STATE_STORE_SETTINGS
            if spark.conf.get(setting, None) is None
        ]
        for setting in unset_settings:
            spark.conf.set(setting, _STATE_STORE_SETTINGS[setting])
        try:
            yield
        finally:
            for setting in unset_settings:
                spark.conf.unset(setting)
