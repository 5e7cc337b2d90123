"""Common query patterns, written so that no single task has to process an entire group."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    desc,
    explode,
    isnotnull,
    lit,
    row_number,
    shiftright,
    struct,
    when,
)

from tallyhouse.functions.columns import ColumnOrName, sums

# Ids that differ only in this many low bits share a bucket, so a bucket holds at most 4,096 ids.
_ID_BUCKET_BITS = 12


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def cross_join_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine the columns of several single-row ``summaries`` into one row."""
    unioned = union_by_name(summaries)
    return unioned.agg(*(F.max(column).alias(column) for column in unioned.columns))


def with_match_flag(
    df: DataFrame, lookup: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` marking rows whose ``key`` is in ``lookup``, which must be unique on ``key``."""
    flagged_keys = lookup.select(key, lit(True).alias(flag_col))
    return df.join(flagged_keys, key, "left").withColumn(flag_col, isnotnull(flag_col))


def id_bucket(id_col: str) -> Column:
    """Return the bucket number of an id. Each bucket covers a fixed-size range of consecutive ids."""
    return shiftright(id_col, _ID_BUCKET_BITS)


def collect_item_sets(
    df: DataFrame, owner_cols: Sequence[str], item_col: str
) -> DataFrame:
    """Collect each owner's distinct values of the integer ``item_col`` into one or more ``items`` arrays.

    Each array covers one id bucket, which bounds its size and spreads owners with many items across tasks.
    """
    item_sets = df.groupBy(*owner_cols, id_bucket(item_col)).agg(
        collect_set(item_col).alias("items")
    )
    return item_sets.select(*owner_cols, "items")


def distinct_pairs(df: DataFrame, owner_col: str, item_col: str) -> DataFrame:
    """Deduplicate (owner, item) pairs. Collecting them into sets shuffles far fewer rows than ``distinct``."""
    return collect_item_sets(df, [owner_col], item_col).select(
        owner_col, explode("items").alias(item_col)
    )


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    limit: int,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their row number as ``place``.

    Spark applies the limit in every task before the shuffle, so a large group shuffles only its top rows.
    """
    place = col("place")
    return (
        df.withColumn(
            "place",
            row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by)),
        )
        .filter(place <= limit)
        .withColumn("place", place.cast("bigint"))
    )


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key by ``order_by``. Unlike a window, this reduces hot keys before the shuffle."""
    return _extreme_per_key(F.min, df, keys, order_by)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key by ``order_by``. Unlike a window, this reduces hot keys before the shuffle."""
    return _extreme_per_key(F.max, df, keys, order_by)


def _extreme_per_key(
    agg_func: Callable[[Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    other_cols = [column for column in df.columns if column not in (*keys, *order_by)]
    return (
        df.groupBy(*keys)
        .agg(agg_func(struct(*order_by, *other_cols)).alias("_row"))
        .select(*keys, "_row.*")
    )


def filter_nth_highest(df: DataFrame, value_col: str, n: int) -> DataFrame:
    """Return the rows with the ``n``-th highest distinct ``value_col``, or none if there are fewer distinct values."""
    top_values = df.select(value_col).distinct().orderBy(desc(value_col)).limit(n)
    nth_value = top_values.agg(
        when(count(value_col) == n, F.min(value_col)).alias(value_col)
    )
    return df.join(broadcast(nth_value), value_col, "left_semi")


def merge_spans(
    spans: DataFrame,
    within: Sequence[str],
    max_gap_days: int,
    summed: Sequence[str] = (),
) -> DataFrame:
    """Merge date spans (``first_day``, ``last_day``) that overlap or are at most ``max_gap_days`` apart.

    The ``summed`` columns are totalled per merged span. Each group is sorted in one task, so pre-aggregate events
    to one span per day, which bounds the group size by the number of days.
    """
    window = Window.partitionBy(*within).orderBy("first_day", "last_day")
    prior_max_end = F.max("last_day").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "_after_gap", datediff("first_day", prior_max_end) > max_gap_days
        )
        .withColumn("_run", count_if("_after_gap").over(window))
        .groupBy(*within, "_run")
        .agg(
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
            *sums(*summed)
        )
        .drop("_run")
    )
