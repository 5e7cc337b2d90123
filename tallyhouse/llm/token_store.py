"""Storage for a tokenized corpus in ascending ``doc_id`` order, with each shard compressed by a Re-Pair grammar.

A store is a folder with two Parquet tables. ``shards`` has one row per shard: document ids and token counts, plus the
bit-packed grammar rules, expansion lengths and compressed sequence. ``parts`` has one row per write task, with its
global token offset. It is written last, so a store without it is incomplete and cannot be opened.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    broadcast,
    col,
    expr,
    greatest,
    least,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm.arrays import binary_column, lengths_to_offsets, true_runs
from tallyhouse.llm.grammar import Grammar, pack, unpack
from tallyhouse.llm.tasks import Batches, select_id_and_text, map_batches, slice_batches
from tallyhouse.llm.tokens import Encoder
from tallyhouse.operators.ranking import rank_rows
from tallyhouse.runtime import shuffle_partitions

_PACKED_COLUMNS = ("left", "right", "lengths", "sequence")
_SHARDS_SCHEMA = """
    part int, start_in_part bigint, n_tokens bigint, first_doc_id bigint, last_doc_id bigint, doc_ids array<bigint>,
    doc_tokens binary, terminals bigint, left binary, right binary, lengths binary, sequence binary
"""
_PARTS_SCHEMA = "part int, part_start bigint"

# Rows are large, so use small row groups to bound reader memory and let lookups skip most of a file.
_PARQUET_OPTIONS = {
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}


class TokenStore:
    """A token store in ``folder``. Its binary ``ids`` columns hold little-endian unsigned 32-bit integers."""

    def __init__(self, spark: SparkSession, folder: str):
        # Safe to broadcast: one row per write task, regardless of corpus size.
        parts = broadcast(spark.read.schema(_PARTS_SCHEMA).parquet(f"{folder}/parts"))
        shards = spark.read.schema(_SHARDS_SCHEMA).parquet(f"{folder}/shards")
        self._parts = parts
        self.shards = shards.join(parts, "part").withColumn(
            "start", expr("part_start + start_in_part")
        )

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        folder: str,
        *,
        tokenizer: str | None = None,
        end_id: int = 0,
        shard_bytes: int = 2 << 20,
    ) -> "TokenStore":
        """Tokenize each text, append ``end_id`` and write the token ids to a new ``folder``.

        Each shard holds about ``shard_bytes`` of text; documents are never split, so a long one makes a larger shard.
        Null or empty texts are stored as just ``end_id``. Null document ids sort first, ties are broken by text hash,
        and duplicate rows are preserved. An empty input produces an empty store.
        """
        spark = docs.sparkSession
        encoder = Encoder(spark, tokenizer, end_id)
        schema = to_arrow_schema(StructType.fromDDL(_SHARDS_SCHEMA))

        def compress(batches: Batches) -> Batches:
            tokens_written = 0
            for batch in slice_batches(batches, size=shard_bytes):
                ids, offsets = encoder.encode(batch["text"])
                grammar = Grammar.of(ids)
                shard = {
                    "part": batch["part"][0].as_py(),
                    "start_in_part": tokens_written,
                    "n_tokens": len(ids),
                    "first_doc_id": pc.min(batch["doc_id"]).as_py(),
                    "last_doc_id": pc.max(batch["doc_id"]).as_py(),
                    "doc_ids": batch["doc_id"].to_pylist(),
                    "doc_tokens": pack(np.diff(offsets)),
                    "terminals": grammar.terminals,
                    **{name: pack(getattr(grammar, name)) for name in _PACKED_COLUMNS},
                }
                tokens_written += len(ids)
                yield pa.RecordBatch.from_pylist([shard], schema)

        sort_keys = ["doc_id", xxhash64("text")]
        sorted_docs = (
            select_id_and_text(docs)
            .repartitionByRange(shuffle_partitions(spark), *sort_keys)
            .sortWithinPartitions(*sort_keys)
        )
        shards = map_batches(
            sorted_docs.withColumn("part", spark_partition_id()),
            compress,
            _SHARDS_SCHEMA,
        )
        shards.write.options(**_PARQUET_OPTIONS).parquet(f"{folder}/shards")

        part_sizes = (
            spark.read.schema(_SHARDS_SCHEMA)
            .parquet(f"{folder}/shards")
            .groupBy("part")
            .agg(F.sum("n_tokens").alias("n"))
        )
        parts = rank_rows(part_sizes, ["part"], running=["n"]).selectExpr(
            "part", "running_n - n AS part_start"
        )
        parts.write.parquet(f"{folder}/parts")
        return cls(spark, folder)

    def documents(self, doc_ids: Sequence[int] | None = None) -> DataFrame:
        """Return ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids`` for each document.

        Pass a short list of ``doc_ids`` to read only the matching shards and decompress only those documents.
        """

        def decode(batches: Batches) -> Batches:
            for shard, grammar in _deserialize_shards(batches):
                shard_doc_ids = pa.array(shard["doc_ids"], pa.int64())
                offsets = lengths_to_offsets(unpack(shard["doc_tokens"]))
                is_requested = pc.is_in(
                    shard_doc_ids,
                    shard_doc_ids if doc_ids is None else pa.array(doc_ids, pa.int64()),
                )
                for run_start, run_stop in zip(
                    *true_runs(is_requested.to_numpy(zero_copy_only=False)), strict=True
                ):
                    doc_offsets = offsets[run_start : run_stop + 1]
                    yield pa.record_batch(
                        {
                            "doc_id": shard_doc_ids[run_start:run_stop],
                            "start": shard["start"] + doc_offsets[:-1],
                            "n_tokens": np.diff(doc_offsets),
                            "ids": binary_column(
                                grammar.expand(doc_offsets[0], doc_offsets[-1]),
                                doc_offsets - doc_offsets[0],
                            ),
                        }
                    )

        shards = self.shards
        if doc_ids is not None:
            shards = shards.where(
                (col("first_doc_id") <= max(doc_ids, default=0))
                & (col("last_doc_id") >= min(doc_ids, default=0))
                & arrays_overlap("doc_ids", lit(list(doc_ids)).cast("array<bigint>"))
            )
        return map_batches(
            shards, decode, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        )

    def token_range(self, start: int, stop: int) -> DataFrame:
        """Return the tokens at global offsets ``[start, stop)``, as one row of ``start`` and ``ids`` per shard."""

        def decode(batches: Batches) -> Batches:
            for shard, grammar in _deserialize_shards(batches):
                local_start = max(start - shard["start"], 0)
                local_stop = min(stop - shard["start"], shard["n_tokens"])
                ids = grammar.expand(local_start, local_stop).tobytes()
                yield pa.record_batch(
                    {"start": [shard["start"] + local_start], "ids": [ids]}
                )

        first_part, last_part = self._parts.agg(
            *(
                F.max(when(col("part_start") <= max(offset, 0), col("part")))
                for offset in (start, stop - 1)
            )
        ).first()
        overlaps = greatest("start", lit(start)) < least(
            expr("start + n_tokens"), lit(stop)
        )
        shards = self.shards.where(
            col("part").between(first_part, last_part) & overlaps
        )
        return map_batches(shards, decode, "start bigint, ids binary")


def _deserialize_shards(batches: Batches) -> Iterator[tuple[dict, Grammar]]:
    for batch in batches:
        for row in batch.to_struct_array():
            shard = row.as_py()
            yield shard, Grammar(
                shard["terminals"], *(unpack(shard[name]) for name in _PACKED_COLUMNS)
            )
