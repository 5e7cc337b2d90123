"""Deterministic sampling from the Cartesian product of two tables, without computing the cross join."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    count,
    crc32,
    explode,
    expr,
    lit,
    octet_length,
    repeat,
    row_number,
    shiftright,
)

from tallyhouse.operators.patterns import cross_join_summaries
from tallyhouse.runtime import checkpoint

_HASH_BITS = 32


def sample_combinations(
    left: DataFrame, right: DataFrame, sample_size: int, salt: str
) -> DataFrame:
    """Return the ``sample_size`` pairs with the lowest ``sort_hash``, the CRC-32 of left value, right value and salt.

    Each side must have one column of distinct values. The result adds ``place``, ordered by hash and then by value.

    CRC-32 is linear: given the tail's length, the hash of head + tail is a head term XOR a tail term.
    A hash is low exactly when both terms share their leading bits, so an equi-join on that prefix finds
    all low hashes and nothing else. If the join returns too few rows, it is retried with a shorter prefix.
    """
    (head_col,), (tail_col,) = left.columns, right.columns
    salted_tail = concat(col(tail_col).cast("string"), lit(salt))
    zero_padding = repeat(lit("\0"), "tail_bytes")
    tails = right.withColumn("tail_bytes", octet_length(salted_tail)).withColumn(
        "tail_term", crc32(salted_tail).bitwiseXOR(crc32(zero_padding))
    )
    head_count, tail_count, tail_lengths = cross_join_summaries(
        left.agg(count("*").alias("heads")),
        tails.agg(
            count("*").alias("tails"), collect_set("tail_bytes").alias("lengths")
        ),
    ).first()
    heads = left.withColumn(
        "tail_bytes", explode(lit(tail_lengths).cast("array<int>"))
    ).withColumn("head_term", crc32(concat(col(head_col).cast("string"), zero_padding)))

    def sample_by_prefix(prefix_bits: int) -> DataFrame:
        def with_join_key(df: DataFrame, term_col: str) -> DataFrame:
            return df.withColumn(
                "leading_bits", shiftright(term_col, _HASH_BITS - prefix_bits)
            )

        return checkpoint(
            with_join_key(heads, "head_term")
            .join(with_join_key(tails, "tail_term"), ["tail_bytes", "leading_bits"])
            .select(
                head_col, tail_col, expr("head_term ^ tail_term").alias("sort_hash")
            )
            .orderBy("sort_hash", head_col, tail_col)
            .limit(sample_size)
        )

    # This prefix length is expected to match between four and eight times the requested number of pairs.
    prefix_bits = min(
        _HASH_BITS,
        max(0, (head_count * tail_count // max(4 * sample_size, 1)).bit_length() - 1),
    )
    sample = sample_by_prefix(prefix_bits)
    while prefix_bits > 0 and sample.count() < sample_size:
        prefix_bits = max(0, prefix_bits - 2)
        sample = sample_by_prefix(prefix_bits)
    return sample.withColumn(
        "place",
        row_number()
        .over(Window.orderBy("sort_hash", head_col, tail_col))
        .cast("bigint"),
    )
