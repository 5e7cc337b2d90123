"""Bitmaps of integer keys, packed 64 per row into the bits of a long.

Sequential ids have few gaps, so a bitmap compresses them up to 64-fold. It can often be broadcast when its table
is too large to be, which avoids shuffling the other side of a join. Sparse keys also work, but do not compress.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bool_or,
    broadcast,
    call_function,
    col,
    count,
    isnotnull,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from tallyhouse.functions.columns import ColumnOrName, as_column
from tallyhouse.operators.patterns import with_match_flag
from tallyhouse.runtime import (
    BROADCAST_ROWS,
    broadcast_if_small,
    checkpoint,
    fits_broadcast,
    limit,
    checkpoint_to_parquet,
)

# Keys per 64-bit Bloom filter word, which gives a false positive rate of about 1%.
_KEYS_PER_WORD = 4


class PackedKeys:
    """Bitmap of the ``key`` values of ``df``, for the lookup side of a join. Other columns should be low-cardinality.

    ``is_broadcast`` is true if the bitmap's row count is within the broadcast limit. Otherwise lookups fall back to
    a regular join on the key, which needs no shuffle for tables bucketed by that key.
    """

    def __init__(self, df: DataFrame, key: str):
        self._rows, self._key = df, key
        bitmap = df.groupBy(_run(key).alias("_run"), *df.drop(key).columns).agg(
            bit_or(_bit_mask(key)).alias("_bits")
        )
        bitmap = checkpoint(bitmap)
        self.is_broadcast = fits_broadcast(df.sparkSession, bitmap.count())
        self._runs = broadcast(bitmap)

    def join(self, df: DataFrame) -> DataFrame:
        """Inner join ``df`` to the bitmap on the key, adding the lookup side's other columns."""
        if not self.is_broadcast:
            return df.join(self._rows.hint("merge"), self._key)
        return self._looked_up(df, "inner").filter("_found").drop("_found")

    def mark(self, df: DataFrame, flag_col: str) -> DataFrame:
        """Add ``flag_col``, true if the row's key is in the bitmap. The lookup side must have only the key column."""
        if not self.is_broadcast:
            # Materialise the keys, because AQE cannot split a skewed join against the output of an aggregate.
            return with_match_flag(
                df, checkpoint_to_parquet(self._rows.distinct()), self._key, flag_col
            ).select(*df.columns, flag_col)
        return self._looked_up(df, "left").withColumnRenamed("_found", flag_col)

    def _looked_up(self, df: DataFrame, how: str) -> DataFrame:
        mask = _bit_mask(self._key)
        return (
            df.withColumn("_run", _run(self._key))
            .join(self._runs, "_run", how)
            .withColumn("_found", (col("_bits").bitwiseAND(mask) != 0).eqNullSafe(True))
            .drop("_run", "_bits")
        )


class ParentKeys(PackedKeys):
    """Bitmap of a parent table's keys, for foreign key checks in which nearly all stored child rows match."""

    def mark(self, df: DataFrame, flag_col: str) -> DataFrame:
        """Flag rows that have a parent. If the bitmap is too large to broadcast, look up the few orphan keys instead."""
        if self.is_broadcast:
            return super().mark(df, flag_col)
        foreign_keys = df.select(self._key).dropna().distinct()
        orphan_keys = PackedKeys(
            checkpoint(foreign_keys.join(self._rows, self._key, "left_anti")), self._key
        )
        return orphan_keys.mark(df, flag_col).withColumn(
            flag_col, isnotnull(self._key) & ~col(flag_col)
        )


class ChangedKeys:
    """The ``keys`` of a change batch, used to filter a much larger table without shuffling all of it.

    A small key set is broadcast directly. For a large one, a Bloom filter on the integer column ``by`` is broadcast
    instead, capped at the broadcast row limit. Only rows that pass the filter are shuffled and joined to the actual
    keys, so the result is exact regardless of false positives. The keys are counted if ``row_count`` is omitted.
    """

    def __init__(self, keys: DataFrame, by: str, row_count: int | None = None):
        if row_count is None:
            keys = checkpoint(keys)
            row_count = keys.count()
        self._keys = broadcast_if_small(keys, row_count)
        self._sieve = None
        if not fits_broadcast(keys.sparkSession, row_count):
            word_count = max(
                min(
                    row_count // _KEYS_PER_WORD,
                    limit(keys.sparkSession, BROADCAST_ROWS),
                ),
                1,
            )
            key_hash = xxhash64(col(by).cast("bigint"))
            word_index = pmod(shiftright(key_hash, 18), word_count)
            mask = (
                _bit_mask(key_hash)
                .bitwiseOR(_bit_mask(shiftright(key_hash, 6)))
                .bitwiseOR(_bit_mask(shiftright(key_hash, 12)))
            )
            bloom_filter = self._keys.groupBy(word_index.alias("_word")).agg(
                bit_or(mask).alias("_bits")
            )
            self._sieve = broadcast(checkpoint(bloom_filter))
            self._passes = (col("_word") == word_index) & (
                col("_bits").bitwiseAND(mask) == mask
            )

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` that match a changed key."""
        return self._candidates(df).join(self._keys, self._keys.columns, "left_semi")

    def others(self, df: DataFrame) -> DataFrame:
        """Return the rows that match no changed key. ``df`` may be scanned twice, so it should be materialised."""
        unmatched = self._candidates(df).join(
            self._keys, self._keys.columns, "left_anti"
        )
        return (
            unmatched
            if self._sieve is None
            else unmatched.unionByName(df.join(self._sieve, self._passes, "left_anti"))
        )

    def _candidates(self, df: DataFrame) -> DataFrame:
        return (
            df
            if self._sieve is None
            else df.join(self._sieve, self._passes, "left_semi")
        )


def has_duplicate_keys(df: DataFrame, key: Sequence[str]) -> bool:
    """Check for duplicate keys, which leave a bitmap word of the first key column with fewer set bits than rows."""
    first_col, *other_cols = key
    word_flags = (
        df.dropna(subset=key)
        .groupBy(_run(first_col), *other_cols)
        .agg((count("*") > bit_count(bit_or(_bit_mask(first_col)))).alias("repeats"))
    )
    return bool(word_flags.agg(bool_or("repeats")).first()[0])


def _run(key: str) -> Column:
    return shiftright(key, 6)


def _bit_mask(key: ColumnOrName) -> Column:
    return call_function(
        "shiftleft", lit(1).cast("bigint"), as_column(key).bitwiseAND(63).cast("int")
    )
