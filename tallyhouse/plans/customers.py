"""Customer-level reports and the customer 360 table of lifetime metrics."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    datediff,
    lit,
    posexplode,
    size,
    when,
)

from tallyhouse.functions.columns import ColumnOrName, as_column, sums
from tallyhouse.functions.money import (
    THOUSANDTH,
    change_percent,
    from_cents,
    percent,
    ratio,
    round_metric,
    subtotal_cents,
    sum_subtotals,
)
from tallyhouse.functions.text import fold_case_and_accents, normalize_text
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.patterns import (
    filter_nth_highest,
    earliest_per_key,
    id_bucket,
)
from tallyhouse.operators.typos import fuzzy_match_edges
from tallyhouse.plans import sales
from tallyhouse.runtime import broadcast_if_small, checkpoint
from tallyhouse.sources.star import Source, Star


def customer_360(spark: SparkSession, source: Source) -> DataFrame:
    """Build the customer 360 table from the fact tables: purchases, product variety, revenue and order frequency."""
    star = Star.open(spark, source)
    return build_customer_sheet(star, lifetime_metrics(star))


def lifetime_metrics(star: Star) -> DataFrame:
    """Compute lifetime sales metrics per ``cliente_id`` in a single pass over the order lines.

    Each order's product set is carried alongside its totals. After each explode, only the first row contributes
    to the sums, which avoids double counting.
    """

    def first_row_only(column: ColumnOrName) -> Column:
        return when(col("position") == 0, as_column(column))

    additive_cols = ("orders", "lines", "units", "discount_mils")
    exploded_items = posexplode("items").alias("position", "producto_id")
    return (
        sales.order_sales(star, collect_set("producto_id").alias("items"))
        .select("*", lit(1).alias("orders"), exploded_items)
        .groupBy("cliente_id", id_bucket("producto_id"))
        .agg(
            collect_set("producto_id").alias("items"),
            F.min("fecha").alias("first_purchase"),
            F.max("fecha").alias("last_purchase"),
            *(F.sum(first_row_only(name)).alias(name) for name in additive_cols),
            subtotal_cents(first_row_only("net_cents")).alias("revenue"),
            subtotal_cents(first_row_only("margin_cents")).alias("margin"),
        )
        .select("*", exploded_items)
        .withColumns(
            {
                name: first_row_only(name)
                for name in (*additive_cols, "revenue", "margin")
            }
        )
        .join(star.products.select("producto_id", "categoria"), "producto_id")
        .groupBy("cliente_id")
        .agg(
            F.min("first_purchase").alias("first_purchase"),
            F.max("last_purchase").alias("last_purchase"),
            count("*").alias("products"),
            size(collect_set("categoria")).cast("bigint").alias("categories"),
            *sums("orders", "units"),
            *(
                round_metric(sum_subtotals(name), 2).alias(name)
                for name in ("revenue", "margin")
            ),
            ratio(F.sum("discount_mils") * THOUSANDTH, F.sum("lines"), 4)
            .cast("decimal(6,4)")
            .alias("mean_discount"),
        )
    )


def build_customer_sheet(
    star: Star, metrics: DataFrame, *extra_cols: ColumnOrName
) -> DataFrame:
    """Build the customer 360 columns from the output of ``lifetime_metrics``, followed by ``extra_cols``."""
    category_count = star.products.agg(count_distinct("categoria")).scalar()
    customers = star.customers.withColumns(
        {"cutoff": sales.cutoff(star), "all_categories": category_count}
    )
    mean_gap_days = ratio(
        datediff("last_purchase", "first_purchase"), col("orders") - 1, 1
    )
    return metrics.join(customers, "cliente_id").select(
        "cliente_id",
        "razon_social",
        "canal",
        "localidad",
        "zona",
        "first_purchase",
        "last_purchase",
        datediff("cutoff", "last_purchase").alias("idle_days"),
        "orders",
        "products",
        "categories",
        "units",
        round_metric("revenue", 2).alias("revenue"),
        round_metric("margin", 2).alias("margin"),
        "mean_discount",
        ratio("revenue", "orders", 2).alias("mean_ticket"),
        percent("margin", "revenue", 2).alias("margin_pct"),
        mean_gap_days.cast("decimal(8,1)").alias("days_between_orders"),
        (col("all_categories") - col("categories")).alias("categories_unbought"),
        *extra_cols,
    )


def never_delivered(spark: SparkSession, source: Source) -> DataFrame:
    """Return registered customers with no delivered orders."""
    star = Star.open(spark, source)
    with_deliveries = sales.delivered_orders(star).select("cliente_id").distinct()
    without_deliveries = star.customers.join(with_deliveries, "cliente_id", "left_anti")
    return without_deliveries.select(
        "cliente_id", "razon_social", "canal", "fecha_alta"
    )


def first_per_group(spark: SparkSession, source: Source) -> DataFrame:
    """Return each customer's first purchase and its order amount."""
    star = Star.open(spark, source)
    orders = sales.order_sales(star).select(
        "cliente_id", "fecha", "pedido_id", "net_cents"
    )
    return (
        earliest_per_key(orders, ["cliente_id"], ["fecha", "pedido_id"])
        .join(star.customers, "cliente_id")
        .select(
            "cliente_id",
            "razon_social",
            "pedido_id",
            col("fecha").alias("first_purchase"),
            round_metric(from_cents("net_cents")).alias("amount"),
        )
    )


def nth_by_value(spark: SparkSession, source: Source, *, rank: int = 2) -> DataFrame:
    """Return all customers at the given dense ``rank`` by descending revenue."""
    customers = filter_nth_highest(
        _customer_revenue(Star.open(spark, source)), "revenue", rank
    )
    return customers.select(
        "cliente_id", "razon_social", round_metric("revenue").alias("revenue")
    )


def above_group_mean(spark: SparkSession, source: Source) -> DataFrame:
    """Return customers whose revenue exceeds the mean for their shop type.

    The means are aggregated and joined back, because a window would put a whole shop type in one task.
    """
    customers = _customer_revenue(Star.open(spark, source))
    group_totals = customers.groupBy("canal").agg(
        count("*").alias("peers"), F.sum("revenue").alias("peer_revenue")
    )
    scaled_revenue = col("revenue") * col("peers")
    return (
        customers.join(broadcast_if_small(group_totals), "canal")
        .filter(scaled_revenue > col("peer_revenue"))
        .select(
            "cliente_id",
            "razon_social",
            "canal",
            round_metric("revenue").alias("revenue"),
            ratio("peer_revenue", "peers").alias("canal_mean"),
            change_percent(scaled_revenue, "peer_revenue").alias("above_mean_pct"),
        )
    )


def share_within_group(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each shop type's share of revenue per town, ignoring case and accents in town names."""
    by_town = Window.partitionBy("town")
    return (
        sales.customer_sales(Star.open(spark, source))
        .groupBy("canal", fold_case_and_accents("localidad").alias("town"))
        .agg(F.min("localidad").alias("spelling"), *sums("revenue"))
        .withColumns(
            {
                "localidad": F.min("spelling").over(by_town),
                "town_revenue": F.sum("revenue").over(by_town),
            }
        )
        .select(
            "localidad",
            "canal",
            round_metric("revenue").alias("revenue"),
            percent("revenue", "town_revenue").alias("town_share_pct"),
        )
    )


def duplicate_customer_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster duplicate customer records and use the lowest ID in each cluster as the master ID.

    Customers in the same town match if their names differ by at most one typo, ignoring case, accents and
    whitespace. Clustering is transitive, so indirect matches join the same cluster.
    """
    customers = Star.open(spark, source).customers
    names = customers.select(
        "cliente_id", normalize_text("localidad"), normalize_text("razon_social")
    ).toDF("id", "block", "text")
    clusters = connected_components(fuzzy_match_edges(names)).withColumnRenamed(
        "node", "cliente_id"
    )
    return customers.join(clusters, "cliente_id", "left").select(
        "cliente_id",
        "razon_social",
        coalesce("component", "cliente_id").alias("master_cliente_id"),
        coalesce("size", lit(1)).alias("cluster_size"),
    )


def _customer_revenue(star: Star) -> DataFrame:
    return checkpoint(
        sales.customer_sales(star).select(
            "cliente_id", "razon_social", "canal", "revenue"
        )
    )
