"""Market basket analysis: product associations and next-product recommendations."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    getbit,
    least,
    lit,
    size,
    sort_array,
    when,
    zeroifnull,
)

from tallyhouse.functions.columns import to_exact_decimal, lookup
from tallyhouse.functions.money import percent, ratio, wide_product
from tallyhouse.functions.text import fold_case_and_accents
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.cooccurrence import pair_counts
from tallyhouse.operators.itemsets import frequent_itemsets
from tallyhouse.operators.suggestions import recommend_by_pairs
from tallyhouse.plans import sales
from tallyhouse.runtime import (
    checkpoint,
    run_concurrently,
    checkpoint_to_parquet,
    repartition_by_range,
    select_materialized,
)
from tallyhouse.sources.star import Source, Star, shared

# Minimum co-occurrence count for recommendations. Less frequent pairs are treated as noise.
SUGGESTION_SUPPORT = 20

_USABLE_LONG_BITS = 63


def basket_pairs(
    spark: SparkSession,
    source: Source,
    *,
    min_together: int = 25,
    distinct_orders: bool = False
) -> DataFrame:
    """Return co-purchased product pairs with support, confidence in both directions and lift.

    ``together`` counts pairs of lines, so a product on two lines of an order counts twice and confidence may
    exceed 100%. With ``distinct_orders`` it counts orders instead.
    """
    star = Star.open(spark, source)
    if distinct_orders:
        pairs = pair_counts(_distinct_item_baskets(star, "producto_id"), min_together)
    else:
        # Cap the threshold at SUGGESTION_SUPPORT so a report run can reuse these counts for recommendations.
        pairs = _line_pairs(star, min(min_together, SUGGESTION_SUPPORT)).filter(
            col("together") >= min_together
        )
    product_names = star.products.select("producto_id", "nombre")
    return (
        pairs.join(product_names.toDF("item_a", "producto_a"), "item_a")
        .join(product_names.toDF("item_b", "producto_b"), "item_b")
        .withColumn("all_orders", _delivered_order_count(star))
        .select(
            col("item_a").alias("producto_id_a"),
            col("item_b").alias("producto_id_b"),
            "producto_a",
            "producto_b",
            "together",
            percent("together", "all_orders", 2).alias("support_pct"),
            percent("together", "baskets_a").alias("confidence_a_b_pct"),
            percent("together", "baskets_b").alias("confidence_b_a_pct"),
            ratio(*_lift_terms(), 2).alias("lift"),
        )
    )


def category_affinity(spark: SparkSession, source: Source) -> DataFrame:
    """Compute support and lift for category pairs, with the two names of each pair in alphabetical order."""
    category_baskets = checkpoint(_weighted_category_baskets(Star.open(spark, source)))
    a, b = col("item_a"), col("item_b")
    is_sorted = fold_case_and_accents(a) <= fold_case_and_accents(b)
    return (
        pair_counts(category_baskets)
        .withColumn("all_orders", category_baskets.agg(F.sum("weight")).scalar())
        .select(
            when(is_sorted, a).otherwise(b).alias("categoria_a"),
            when(is_sorted, b).otherwise(a).alias("categoria_b"),
            "together",
            percent("together", "all_orders").alias("support_pct"),
            ratio(*_lift_terms(), 3).alias("lift"),
        )
    )


def next_product(
    spark: SparkSession, source: Source, *, min_together: int = SUGGESTION_SUPPORT
) -> DataFrame:
    """Recommend to each customer the unpurchased product that co-occurs most often with their past purchases."""
    star = Star.open(spark, source)
    baskets = checkpoint_to_parquet(_line_baskets(star))
    pairs = (
        _line_pairs(star, min_together)
        if star.is_sharing
        else pair_counts(baskets, min_together)
    )
    # Without repartitioning, every task holding one of a customer's orders would sort and shuffle that customer's
    # products. The low bits of the basket ID act as a salt to split customers with very many orders.
    purchases = baskets.selectExpr(
        "cliente_id AS owner", "basket & 255 AS part", "items"
    )
    purchases = repartition_by_range(
        purchases, "owner", "part", row_count=sales.estimate_line_count(star)
    )
    return (
        recommend_by_pairs(
            purchases.select("owner", explode("items").alias("item")), pairs
        )
        .withColumnsRenamed({"owner": "cliente_id", "item": "producto_id"})
        .join(star.customers, "cliente_id")
        .join(sales.catalogue(star), "producto_id")
        .select(
            "cliente_id",
            "razon_social",
            "canal",
            "producto_id",
            "producto",
            "categoria",
            "score",
        )
    )


def frequent_bundles(
    spark: SparkSession,
    source: Source,
    *,
    min_orders: int = 25,
    support_divisor: int = 1000,
    max_products: int = 5
) -> DataFrame:
    """Find candidate bundles: itemsets in at least ``min_orders`` orders with support >= ``1 / support_divisor``."""
    star = Star.open(spark, source)
    baskets, order_count = run_concurrently(
        spark,
        lambda: checkpoint_to_parquet(_distinct_item_baskets(star, "producto_id")),
        sales.delivered_orders(star).count,
    )
    min_baskets = max(min_orders, math.ceil(Fraction(order_count, support_divisor)))
    return frequent_itemsets(baskets, min_baskets, max_products).select(
        array_join(col("itemset").cast("array<string>"), ",").alias("bundle"),
        size("itemset").alias("products"),
        col("baskets").alias("orders"),
        percent("baskets", order_count, 3).alias("support_pct"),
    )


def product_families(
    spark: SparkSession,
    source: Source,
    *,
    min_orders: int = 25,
    min_confidence: float = 0.2,
    min_lift: float = 10.0
) -> DataFrame:
    """Group products into families, the connected components of the product association graph.

    Two products share an edge if they co-occur in at least ``min_orders`` orders and meet both ``min_confidence``
    (relative to the less frequent product) and ``min_lift``. A product with no edges forms its own family.
    """
    star = Star.open(spark, source)
    observed, expected = _lift_terms()
    edges = checkpoint(
        pair_counts(_distinct_item_baskets(star, "producto_id"), min_orders)
        .withColumn("all_orders", _delivered_order_count(star))
        .filter(
            col("together")
            >= least("baskets_a", "baskets_b") * to_exact_decimal(min_confidence)
        )
        .filter(observed >= expected * to_exact_decimal(min_lift))
        .selectExpr("item_a AS a", "item_b AS b")
    )
    degrees = (
        edges.select(explode(array("a", "b")).alias("node")).groupBy("node").count()
    )
    return (
        star.products.withColumnRenamed("producto_id", "node")
        .join(connected_components(edges), "node", "left")
        .join(degrees, "node", "left")
        .select(
            col("node").alias("producto_id"),
            coalesce("component", "node").alias("family_id"),
            coalesce("size", lit(1)).alias("family_size"),
            zeroifnull("count").alias("links"),
        )
    )


def _line_baskets(star: Star) -> DataFrame:
    """Return each delivered order's products, one per line. Line numbers are 16-bit, which bounds the array size."""
    if star.is_sharing:
        items_expr = "sort_array(items.producto_id) AS items"
        return select_materialized(
            sales.order_book(star),
            "pedido_id AS basket",
            "cliente_id",
            items_expr,
            "1L AS weight",
        )
    return _delivered_baskets(star, star.lines, sort_array(collect_list("producto_id")))


@shared
def _line_pairs(star: Star, min_together: int) -> DataFrame:
    return pair_counts(_line_baskets(star), min_together)


def _distinct_item_baskets(star: Star, item_col: str) -> DataFrame:
    """Return each delivered order's distinct ``item_col`` values, limited to products in the catalogue."""
    lines = star.lines.join(star.products, "producto_id")
    return _delivered_baskets(star, lines, sort_array(collect_set(item_col))).drop(
        "cliente_id"
    )


def _weighted_category_baskets(star: Star) -> DataFrame:
    """Return one basket per distinct category set, weighted by its number of delivered orders.

    There are far fewer sets than orders. If the categories fit in the bits of a long, they are encoded as a
    bitmask, which is much cheaper to aggregate than a set of names.
    """

    def merge_identical(baskets: DataFrame) -> DataFrame:
        return baskets.groupBy("items").agg(
            F.min("basket").alias("basket"), F.sum("weight").alias("weight")
        )

    categories = sorted(
        name
        for (name,) in star.products.select("categoria")
        .distinct()
        .take(_USABLE_LONG_BITS + 1)
    )
    if not 0 < len(categories) <= _USABLE_LONG_BITS:
        return merge_identical(_distinct_item_baskets(star, "categoria"))

    bits = star.products.withColumn(
        "bit", lookup("categoria", {name: 2**i for i, name in enumerate(categories)})
    )
    masks = merge_identical(
        _delivered_baskets(
            star, star.lines.join(bits, "producto_id"), bit_or("bit").cast("bigint")
        )
    )
    return masks.withColumn(
        "items", F.filter(lit(categories), lambda _, i: getbit("items", i) == 1)
    )


def _delivered_baskets(star: Star, lines: DataFrame, items_agg: Column) -> DataFrame:
    return (
        lines.groupBy("pedido_id")
        .agg(items_agg.alias("items"))
        .join(sales.delivered_orders(star), "pedido_id")
        .selectExpr("pedido_id AS basket", "cliente_id", "items", "1L AS weight")
    )


def _delivered_order_count(star: Star) -> Column:
    return sales.delivered_orders(star).agg(count("*")).scalar()


def _lift_terms() -> tuple[Column, Column]:
    """Return the numerator and denominator of lift, the ratio of observed to expected co-occurrence."""
    return wide_product("together", "all_orders"), wide_product(
        "baskets_a", "baskets_b"
    )
