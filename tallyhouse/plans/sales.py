"""Sales definitions and the base aggregates used by all reports.

A sale is a line of a delivered order whose customer, seller and product exist. Reports do not derive sales by
filtering the wide view. The lines-to-orders join dominates their cost, so each aggregate optimizes it:

* Customer aggregates pre-aggregate the lines per order.
* Product and period aggregates need few order columns, so order ids go into a bitmap that is broadcast if it fits.
* Multi-report runs join once and store each order's lines as an array that is reused at every grain.

Where possible, dimensions are joined after aggregating by the join key. This avoids skew: a customer or product
with a third of all rows is reduced to a single row. Spark prunes the measures and columns that a report does not use.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    datediff,
    inline,
    struct,
    when,
)

from tallyhouse.functions.columns import ColumnOrName, alias_columns, sums
from tallyhouse.functions.dates import month_start
from tallyhouse.functions.money import subtotal_cents, sum_cents, sum_subtotals
from tallyhouse.operators.amounts import with_cents, with_line_cents
from tallyhouse.operators.bitmaps import PackedKeys
from tallyhouse.operators.patterns import with_match_flag
from tallyhouse.runtime import checkpoint_to_parquet, small_splits, spread
from tallyhouse.sources.star import Star, shared

# Lifetime totals are divided by this many months to estimate a monthly impact.
HISTORY_MONTHS = 24

# A customer without a purchase for more than this many days is dormant.
DORMANT_DAYS = 75

# Estimated row count of an order with its lines, used to size tasks.
_ROWS_PER_ORDER = 4

# Maps each monetary measure to the cents column that it sums.
_CENTS_COLUMNS = {
    "gross": "gross_cents",
    "revenue": "net_cents",
    "margin": "margin_cents",
}
_LINE_FIELDS = (
    "producto_id",
    "known_product",
    "cantidad",
    "price_cents",
    "cost_cents",
    "discount_mils",
)


def is_delivered() -> Column:
    """Return the predicate for delivered orders, which count as revenue."""
    return col("estado") == "entregado"


def delivered_orders(star: Star) -> DataFrame:
    """Return all delivered orders, including those with no matching lines, customer or seller."""
    return star.orders.filter(is_delivered()).drop("estado")


def delivered_orders_with_seller(star: Star) -> DataFrame:
    """Return delivered orders whose seller exists. The customer key is not validated."""
    return delivered_orders(star).join(star.sellers, "vendedor_id", "left_semi")


def billable_orders(star: Star) -> DataFrame:
    """Return delivered orders whose seller and customer exist, with the customer's shop type."""
    return delivered_orders_with_seller(star).join(
        star.customers.select("cliente_id", "canal"), "cliente_id"
    )


def cutoff(star: Star) -> Column:
    """Return the date of the latest delivered order, which every report uses as its as-of date."""
    return delivered_orders(star).agg(F.max("fecha")).scalar()


def catalogue(star: Star) -> DataFrame:
    """Return each product's id, name (as ``producto``) and category."""
    return star.products.select(
        "producto_id", col("nombre").alias("producto"), "categoria"
    )


def estimate_line_count(star: Star) -> int:
    """Estimate the line count for task sizing. Counting orders avoids scanning the lines."""
    return star.orders.count() * _ROWS_PER_ORDER


def repartition_by_order(star: Star, lines: DataFrame) -> DataFrame:
    """Repartition ``lines`` by order id, unless already bucketed, before collecting them into per-order arrays.

    Spark collects by sorting. Without this step, it sorts each task's entire input, spills, and shuffles large arrays.
    """
    return (
        lines
        if star.is_bucketed
        else spread(lines, "pedido_id", row_count=estimate_line_count(star))
    )


@shared
def order_book(star: Star) -> DataFrame:
    """Return one row per delivered order with lines: all lines as ``items``, plus totals over known products.

    ``known_seller`` flags whether the seller exists, and ``canal`` is null for unknown customers. Items store only
    unit values, because line amounts compress poorly and are cheap to recompute.
    """
    is_known = col("known_product")
    totals = {
        name: F.sum(when(is_known, col(name)))
        for name in ("units", "discount_mils", *_CENTS_COLUMNS.values())
    }
    orders_with_items = (
        with_cents(repartition_by_order(star, _flagged_lines(star)))
        .withColumn("units", col("cantidad"))
        .groupBy("pedido_id")
        .agg(
            collect_list(struct(*_LINE_FIELDS)).alias("items"),
            count_if(is_known).alias("lines"),
            *alias_columns(totals),
        )
        .join(_flagged_orders(star), "pedido_id")
    )
    # With many shuffle partitions, each map task sorts all of its input lines.
    with small_splits(star.spark):
        return checkpoint_to_parquet(orders_with_items, compact=True)


def delivered_lines(star: Star) -> DataFrame:
    """Return delivered order lines with amounts in cents, order columns and the match flags of ``order_book``."""
    if star.is_sharing:
        lines = order_book(star).select(
            "fecha", "cliente_id", "canal", "known_seller", inline("items")
        )
        return with_line_cents(lines)
    orders = with_match_flag(
        delivered_orders(star), star.sellers, "vendedor_id", "known_seller"
    )
    return with_cents(_flagged_lines(star)).join(orders, "pedido_id")


def order_sales(star: Star, *extra_aggs: Column) -> DataFrame:
    """Return totals and ``extra_aggs`` over lines of known products, per delivered order with a known seller.

    The customer key is not validated.
    """
    if star.is_sharing and not extra_aggs:
        return (
            order_book(star)
            .filter("known_seller AND lines > 0")
            .drop("items", "canal", "known_seller")
        )
    return _aggregate_per_order(_catalogue_lines(star), *extra_aggs).join(
        delivered_orders_with_seller(star), "pedido_id"
    )


def tickets(star: Star) -> DataFrame:
    """Return one row per order with sales, with the customer's shop type. ``net_cents`` is the order value."""
    return order_sales(star).join(
        star.customers.select("cliente_id", "canal"), "cliente_id"
    )


def line_amounts_for_orders(star: Star, orders: DataFrame) -> DataFrame:
    """Return units and cents for lines of known products in ``orders``, ready to aggregate by the order columns.

    Those columns should have low cardinality. If the join needs a shuffle, lines are pre-aggregated per order.
    """
    order_bitmap = PackedKeys(orders, "pedido_id")
    lines = _catalogue_lines(star)
    return order_bitmap.join(
        lines if order_bitmap.is_broadcast else _aggregate_per_order(lines)
    )


def sales_by_period(star: Star, **periods: Column) -> DataFrame:
    """Aggregate units, revenue and margin by ``periods``, which are expressions over ``fecha``."""
    amounts = (
        tickets(star).withColumns(periods)
        if star.is_sharing
        else line_amounts_for_orders(star, _order_keys(star, periods))
    )
    return amounts.groupBy(*periods).agg(*sums("units"), *_revenue_and_margin())


def sales_and_customers_by(star: Star, **keys: ColumnOrName) -> DataFrame:
    """Aggregate orders, units, gross, revenue, margin and exact ``active_customers`` by order-level ``keys``."""
    return (
        order_sales(star)
        .groupBy("cliente_id", *alias_columns(keys))
        .agg(
            *_order_counts(),
            *(
                subtotal_cents(cents_col).alias(name)
                for name, cents_col in _CENTS_COLUMNS.items()
            ),
        )
        .join(star.customers, "cliente_id", "left_semi")
        .groupBy(*keys)
        .agg(
            count("*").alias("active_customers"),
            *sums("orders", "units"),
            *(sum_subtotals(name).alias(name) for name in _CENTS_COLUMNS),
        )
    )


def customer_order_totals(star: Star) -> DataFrame:
    """Return lifetime totals for every ``cliente_id`` in ``order_sales``, including unknown customers."""
    return (
        order_sales(star)
        .groupBy("cliente_id")
        .agg(
            F.min("fecha").alias("first_purchase"),
            F.max("fecha").alias("last_purchase"),
            *_order_counts(),
            *sums("lines", "discount_mils"),
            *_revenue_and_margin(),
        )
    )


@shared
def customer_sales(star: Star) -> DataFrame:
    """Return one row per customer with sales: attributes, lifetime totals and ``idle_days`` as of the cutoff date."""
    return (
        customer_order_totals(star)
        .join(star.customers.withColumn("cutoff", cutoff(star)), "cliente_id")
        .withColumn("idle_days", datediff("cutoff", "last_purchase"))
        .drop("cutoff")
    )


def billable_lines(star: Star) -> DataFrame:
    """The lines of billable orders, with day, customer, shop type and cents. Their product is still to be checked."""
    if star.is_sharing:
        lines = delivered_lines(star).filter("known_seller AND canal IS NOT NULL")
    else:
        # Spark overestimates the size of the joined orders, so without the hint it would prefer to broadcast the lines.
        lines = with_cents(star.lines).join(
            billable_orders(star).hint("merge"), "pedido_id"
        )
    return lines.select(
        "fecha",
        "cliente_id",
        "canal",
        "producto_id",
        "cantidad",
        "net_cents",
        "margin_cents",
    )


def billable_lines_by(star: Star, **keys: Column) -> DataFrame:
    """Return billable order lines with all line columns and only the low-cardinality ``keys`` from the order."""
    return PackedKeys(_order_keys(star, keys), "pedido_id").join(with_cents(star.lines))


def product_sales_by(star: Star, **keys: Column) -> DataFrame:
    """Aggregate sales by product and ``keys`` derived from date or shop type, adding product name and category."""
    lines = (
        billable_lines(star).withColumns(keys)
        if star.is_sharing
        else billable_lines_by(star, **keys)
    )
    totals = lines.groupBy("producto_id", *keys).agg(
        F.sum("cantidad").alias("units"), *_revenue_and_margin()
    )
    return totals.join(catalogue(star), "producto_id")


@shared
def product_sales(star: Star) -> DataFrame:
    """Return one row per product with sales."""
    return product_sales_by(star)


def product_month_sales(star: Star) -> DataFrame:
    """Return one row per product and ``month`` with sales."""
    return product_sales_by(star, month=month_start("fecha"))


def _flagged_lines(star: Star) -> DataFrame:
    return with_match_flag(star.lines, star.products, "producto_id", "known_product")


def _flagged_orders(star: Star) -> DataFrame:
    orders = with_match_flag(
        delivered_orders(star), star.sellers, "vendedor_id", "known_seller"
    )
    return orders.join(
        star.customers.select("cliente_id", "canal"), "cliente_id", "left"
    )


def _catalogue_lines(star: Star) -> DataFrame:
    return (
        with_cents(star.lines)
        .join(star.products, "producto_id", "left_semi")
        .withColumnRenamed("cantidad", "units")
    )


def _aggregate_per_order(lines: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate lines per order. An order has at most 2**16 lines, so its sums cannot overflow a long."""
    totals = sums("units", "discount_mils", *_CENTS_COLUMNS.values())
    return lines.groupBy("pedido_id").agg(
        count("*").alias("lines"), *totals, *extra_aggs
    )


def _order_keys(star: Star, keys: dict[str, Column]) -> DataFrame:
    return billable_orders(star).select("pedido_id", *alias_columns(keys))


def _order_counts() -> list[Column]:
    return [count("*").alias("orders"), *sums("units")]


def _revenue_and_margin() -> list[Column]:
    return [
        sum_cents(_CENTS_COLUMNS[name]).alias(name) for name in ("revenue", "margin")
    ]
