"""Level-wise frequent itemset mining up to a maximum itemset size.

MLlib's FP-growth has no size limit, so a few dozen identical large baskets make it enumerate an exponential number
of itemsets. It also builds each item's tree in a single task, which a hot item can overload.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    col,
    collect_list,
    explode,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
)

from tallyhouse.operators.cooccurrence import TILE_SIZE, pair_counts
from tallyhouse.operators.patterns import union_by_name
from tallyhouse.runtime import (
    broadcast_if_small,
    checkpoint,
    checkpoint_to_parquet,
    spread,
)


def frequent_itemsets(
    baskets: DataFrame, min_count: int, max_size: int, tile: int = TILE_SIZE
) -> DataFrame:
    """Return every sorted ``itemset`` of 2 to ``max_size`` items that occurs in at least ``min_count`` ``baskets``.

    Baskets have the same schema as for ``pair_counts``, but no duplicate items. Only itemsets already known to be
    frequent are extended: each projected row holds one such ``prefix`` and the later basket items that may extend it.
    """
    baskets = checkpoint_to_parquet(baskets)
    pairs = pair_counts(baskets, min_count, tile)
    level = checkpoint(
        pairs.selectExpr("array(item_a) AS prefix", "item_b AS item", "together")
    )
    projected = build_initial_prefixes(
        baskets, level.select(explode(array_append("prefix", col("item")))), tile
    )
    levels = []
    for _ in range(2, max_size):
        level = checkpoint(level)
        itemset_count = level.count()
        if itemset_count == 0:
            break
        levels.append(level)
        extensions = level.groupBy("prefix").agg(
            sort_array(collect_list("item")).alias("extensions")
        )
        projected = checkpoint(
            _extend_prefixes(projected, broadcast_if_small(extensions, itemset_count))
        )
        level = (
            projected.select("weight", "prefix", explode("rest").alias("item"))
            .groupBy("prefix", "item")
            .agg(F.sum("weight").alias("together"))
            .filter(col("together") >= min_count)
        )
    return union_by_name([*levels, level]).selectExpr(
        "array_append(prefix, item) AS itemset", "together AS baskets"
    )


def build_initial_prefixes(
    baskets: DataFrame, frequent_items: DataFrame, tile: int
) -> DataFrame:
    """Return one row per basket and frequent item, with that item as ``prefix`` and the later items as ``rest``.

    Infrequent items are pruned first. Large baskets are distributed across tasks in chunks of ``tile`` prefix items.
    """
    basket_chunks = (
        baskets.filter("size(items) > 2")
        .select("basket", "weight", explode("items").alias("item"))
        .join(
            broadcast_if_small(frequent_items.toDF("item").distinct()),
            "item",
            "left_semi",
        )
        .groupBy("basket", "weight")
        .agg(sort_array(collect_list("item")).alias("items"))
        .filter("size(items) > 2")
        .withColumn("first", explode(sequence(lit(0), size("items") - 3, lit(tile))))
    )
    return (
        spread(basket_chunks, "basket", "first")
        .select(
            "*",
            posexplode(F.slice("items", col("first") + 1, tile)).alias("step", "item"),
        )
        .withColumn("position", col("first") + col("step"))
        .select(
            "weight",
            array("item").alias("prefix"),
            _slice_after_position("items").alias("rest"),
        )
    )


def _extend_prefixes(projected: DataFrame, extensions: DataFrame) -> DataFrame:
    """Extend each prefix with every frequent extension in its basket that has at least one more after it."""
    return (
        projected.filter("size(rest) > 1")
        .join(extensions.filter("size(extensions) > 1"), "prefix")
        .select("weight", "prefix", array_intersect("extensions", "rest").alias("kept"))
        .select("*", posexplode("kept").alias("position", "item"))
        .filter("position + 1 < size(kept)")
        .withColumns(
            {
                "prefix": array_append("prefix", col("item")),
                "rest": _slice_after_position("kept"),
            }
        )
        .select("weight", "prefix", "rest")
    )


def _slice_after_position(array_col: str) -> Column:
    return F.slice(array_col, col("position") + 2, size(array_col))
