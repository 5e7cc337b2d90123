"""Derived datasets for field sales: campaign groups, samples, visit schedules and renumbered order lines.

Pseudo-random values are derived from a hash of the row key, so results are deterministic across runs.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    desc,
    greatest,
    lit,
    struct,
)

from tallyhouse.functions.columns import integer_divide
from tallyhouse.functions.dates import skip_sunday
from tallyhouse.functions.draws import (
    uniform_index,
    hash_uniform_53bit,
    skewed_index,
    assign_stratum,
    hash_uniform,
)
from tallyhouse.functions.money import ratio
from tallyhouse.operators.ranking import rank_rows
from tallyhouse.operators.sampling import sample_combinations
from tallyhouse.operators.spines import replicate_rows
from tallyhouse.plans import sales
from tallyhouse.runtime import broadcast_if_small, checkpoint
from tallyhouse.sources.schema import LINE_FEED
from tallyhouse.sources.star import Source, Star

_DAYS_PER_MONTH = 30


def line_numbering(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate raw order lines and number them consecutively within each order, regardless of order size."""
    line_columns = [
        "producto_id",
        "cantidad",
        "precio_unitario",
        "descuento_pct",
        "costo_unitario",
    ]
    lines = (
        Star.open(spark, source)
        .table(LINE_FEED.name)
        .filter("pedido_id IS NOT NULL AND producto_id IS NOT NULL")
        .select("pedido_id", *line_columns)
        .distinct()
    )
    numbered_lines = rank_rows(lines, line_columns, within=["pedido_id"])
    return numbered_lines.select(
        "pedido_id", col("place").cast("int").alias("linea"), *line_columns
    )


def hash_assignment(
    spark: SparkSession, source: Source, *, group_limits: Sequence[float] = (0.12, 0.45)
) -> DataFrame:
    """Assign each customer to a campaign group and to a seller who will call them.

    Groups are numbered from 1. Each limit is the cumulative share of customers up to and including that group.
    """
    star = Star.open(spark, source)
    sellers = checkpoint(star.sellers.select("vendedor_id"))
    seller_count = sellers.count()
    campaign_group = assign_stratum(
        "draw", dict(enumerate(group_limits, 1)), len(group_limits) + 1
    )
    return (
        star.customers.withColumn("draw", hash_uniform("cliente_id", "freq"))
        .withColumn("place", uniform_index("cliente_id", "vend", seller_count))
        .join(
            broadcast_if_small(rank_rows(sellers, ["vendedor_id"]), seller_count),
            "place",
            "left",
        )
        .select(
            "cliente_id", "draw", campaign_group.alias("campaign_group"), "vendedor_id"
        )
    )


def skewed_pick(
    spark: SparkSession, source: Source, *, exponent: float = 2.2, salt: str = "prod"
) -> DataFrame:
    """Assign each customer one sample product, drawn from all sold products and weighted towards best sellers.

    ``place`` is the product's rank by units sold. A higher ``exponent`` gives top-ranked products more weight.
    """
    star = Star.open(spark, source)
    products = checkpoint(
        sales.product_sales(star).select("producto_id", "producto", "units")
    )
    product_count = products.count()
    return (
        star.customers.withColumn("draw", hash_uniform_53bit("cliente_id", salt))
        .withColumn("place", skewed_index("draw", product_count, exponent))
        .join(
            broadcast_if_small(
                rank_rows(products, [desc("units"), "producto_id"]), product_count
            ),
            "place",
        )
        .select("cliente_id", "draw", "place", "producto_id", "producto")
    )


def cross_sample(
    spark: SparkSession, source: Source, *, size: int = 320, salt: str = "orden"
) -> DataFrame:
    """Return a deterministic, fixed-size sample of all customer-category pairs for shelf checks."""
    star = Star.open(spark, source)
    customers = star.customers.select("cliente_id")
    categories = star.products.select("categoria").distinct()
    return sample_combinations(customers, categories, size, salt)


def activity_window(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the activity window and 30-day order rate for each customer with a delivered order.

    The window runs from the later of the registration date and the start of the order history to the cutoff date.
    """
    star = Star.open(spark, source)
    orders = sales.delivered_orders(star)
    history_bounds = orders.agg(
        struct(F.min("fecha").alias("first_day"), F.max("fecha").alias("last_day"))
    ).scalar()
    start = greatest("fecha_alta", "history.first_day")
    end = col("history.last_day")
    return (
        orders.groupBy("cliente_id")
        .agg(count("*").alias("orders"), F.max("fecha").alias("last_order"))
        .join(star.customers.withColumn("history", history_bounds), "cliente_id")
        .filter(start < end)
        .select(
            "cliente_id",
            start.alias("window_start"),
            end.alias("window_end"),
            datediff(end, start).alias("window_days"),
            datediff(end, "last_order").alias("idle_days"),
            "orders",
            ratio("orders", datediff(end, start), 3, factor=_DAYS_PER_MONTH).alias(
                "monthly_orders"
            ),
        )
    )


def expected_order_schedule(
    spark: SparkSession,
    source: Source,
    *,
    horizon_days: int = 30,
    active_days: int = sales.DORMANT_DAYS
) -> DataFrame:
    """Schedule deliveries evenly over the horizon at each active customer's historical order rate, skipping Sundays."""
    expected_orders = ratio(col("orders") * Decimal(horizon_days), "window_days").cast(
        "bigint"
    )
    active_customers = (
        activity_window(spark, source)
        .filter(col("idle_days") <= active_days)
        .withColumn("expected_orders", greatest(expected_orders, lit(1)))
    )
    visit_count = col("expected_orders")
    days_ahead = integer_divide(
        horizon_days * col("visit_no") + visit_count - 1, visit_count
    ).cast("int")
    return replicate_rows(
        active_customers, ["cliente_id"], "expected_orders", "visit_no"
    ).select(
        "cliente_id",
        "visit_no",
        "window_start",
        visit_count,
        skip_sunday(date_add("window_end", days_ahead)).alias("planned_date"),
    )
