"""Skew joins that salt hot keys explicitly, regardless of downstream operators or adaptive query execution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    when,
)

from tallyhouse.functions.columns import ColumnOrName
from tallyhouse.runtime import checkpoint, fits_broadcast, shuffle_partitions

_PARTS_PER_SHARE = 8


def lookup_join(
    df: DataFrame, lookup: DataFrame, key: str, *, by: ColumnOrName, how: str = "inner"
) -> DataFrame:
    """Broadcast join the narrow ``lookup`` if its row count is small enough; otherwise use ``salted_join``."""
    if fits_broadcast(df.sparkSession, lookup.count()):
        return df.join(broadcast(lookup), key, how)
    return salted_join(df, lookup, key, by=by, how=how)


def salted_join(
    df: DataFrame, lookup: DataFrame, key: str, *, by: ColumnOrName, how: str = "inner"
) -> DataFrame:
    """Join ``df``, which may be heavily skewed on ``key``, to a ``lookup`` with few rows per key.

    A key with more than one task's share of the rows is salted by the hash of ``by``, with several salts per share
    to balance the load, and its lookup rows are replicated for each salt. There cannot be more hot keys than
    tasks, which bounds the only broadcast. The key column of ``df`` is scanned two extra times, so it should come from
    materialized data. ``how`` can be any join type driven by the left side.
    """
    rows_per_task = df.count() // shuffle_partitions(df.sparkSession) + 1
    salt_counts = df.groupBy(key).agg(
        ceil(count("*") * _PARTS_PER_SHARE / rows_per_task).cast("int").alias("_parts")
    )
    hot_keys = broadcast(
        checkpoint(salt_counts.filter(col("_parts") > _PARTS_PER_SHARE))
    )
    num_salts = coalesce("_parts", lit(1))
    # Null keys never match, so those rows can go to any partition.
    salt = when(isnull(key), F.hash(by)).otherwise(pmod(F.hash(by), num_salts))
    salted = df.join(hot_keys, key, "left").withColumn("_part", salt).drop("_parts")
    replicated_lookup = lookup.join(hot_keys, key, "left").withColumn(
        "_part", explode(sequence(lit(0), num_salts - 1))
    )
    return salted.join(replicated_lookup.drop("_parts"), [key, "_part"], how).drop(
        "_part"
    )
