"""Item co-occurrence counts across baskets, without a self-join of the order lines.

Each basket row has ``basket`` (a unique id), ``items`` (a sorted array that may contain duplicates) and ``weight``
(the number of identical baskets it represents). Items that cannot reach the minimum count are pruned first. Pairs
are partially aggregated in the task that generates them, and no row yields more than ``TILE_SIZE`` squared pairs:
larger baskets are split into tiles that are counted by different tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    xxhash64,
    zeroifnull,
)

from tallyhouse.functions.columns import integer_divide
from tallyhouse.runtime import (
    broadcast_if_small,
    checkpoint,
    checkpoint_to_parquet,
    spread,
)

TILE_SIZE = 256


def pair_counts(
    baskets: DataFrame, min_count: int = 1, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return each pair ``item_a < item_b`` whose co-occurrence count, ``together``, is at least ``min_count``.

    Duplicate items in a basket count once per occurrence. ``baskets_a`` and ``baskets_b`` count the baskets that
    contain each item, ignoring duplicates.
    """
    baskets = checkpoint_to_parquet(baskets)
    items = checkpoint(_candidate_items(baskets, min_count))
    item_count, max_basket_size = items.agg(
        count("*"), zeroifnull(F.max("widest"))
    ).first()
    items = broadcast_if_small(items.select("item", "baskets"), item_count)
    items_a = items.toDF("item_a", "baskets_a")
    items_b = items.toDF("item_b", "baskets_b")

    pairs = (
        baskets.filter(size("items").between(2, tile_size))
        .select("weight", "items", posexplode("items").alias("position", "item_a"))
        .join(items_a, "item_a", "left_semi")
        .select(
            "item_a",
            explode(F.slice("items", col("position") + 2, tile_size)).alias("item_b"),
            "weight",
        )
        .filter("item_a < item_b")
    )
    if max_basket_size > tile_size:
        pairs = pairs.unionByName(
            _tiled_pairs(baskets.filter(size("items") > tile_size), items, tile_size)
        )
    return (
        pairs.groupBy("item_a", "item_b")
        .agg(F.sum("weight").alias("together"))
        .filter(col("together") >= min_count)
        .join(items_a, "item_a")
        .join(items_b, "item_b")
    )


def _candidate_items(baskets: DataFrame, min_count: int) -> DataFrame:
    """Return the items that could reach ``min_count``, using an upper bound that credits all duplicates to one pair."""
    max_occurrences = size("items") - size("kinds") + 1
    return (
        baskets.withColumn("kinds", array_distinct("items"))
        .withColumns(
            {
                "width": size("items"),
                "most_pairs": col("weight") * max_occurrences * max_occurrences,
            }
        )
        .select("weight", "width", "most_pairs", explode("kinds").alias("item"))
        .groupBy("item")
        .agg(
            F.sum("weight").alias("baskets"),
            F.max("width").alias("widest"),
            F.sum("most_pairs").alias("bound"),
        )
        .filter(col("bound") >= min_count)
    )


def _tiled_pairs(baskets: DataFrame, items: DataFrame, tile_size: int) -> DataFrame:
    """Generate weighted pairs for large baskets by hashing distinct items into buckets, one tile per bucket pair."""
    item_buckets = (
        baskets.withColumn(
            "strips", integer_divide(size(array_distinct("items")), tile_size) + 1
        )
        .select("basket", "weight", "strips", explode("items").alias("item"))
        .groupBy("basket", "weight", "strips", "item")
        .agg(count("*").alias("lines"))
        .join(items, "item", "left_semi")
        .groupBy(
            "basket",
            "weight",
            "strips",
            pmod(xxhash64("item"), "strips").alias("strip"),
        )
        .agg(collect_list(struct("item", "lines")).alias("cells"))
    )
    tiles = item_buckets.withColumn(
        "other", explode(sequence("strip", col("strips") - 1))
    ).join(
        item_buckets.selectExpr("basket", "strip AS other", "cells AS other_cells"),
        ["basket", "other"],
    )
    return (
        spread(tiles, "basket", "strip", "other")
        .select("weight", "strip", "other", "other_cells", inline("cells"))
        .select(
            "weight",
            "strip",
            "other",
            "item",
            "lines",
            inline("other_cells").alias("partner", "partner_lines"),
        )
        .filter("strip <> other OR item < partner")
        .select(
            least("item", "partner").alias("item_a"),
            greatest("item", "partner").alias("item_b"),
            expr("weight * lines * partner_lines").alias("weight"),
        )
    )
