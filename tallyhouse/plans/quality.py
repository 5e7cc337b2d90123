"""Data quality checks that report defects without modifying the stored data.

Run individually, each check reads only what it needs. With sharing enabled on the ``Star``, checks reuse a common scan.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    inline,
    isnotnull,
    isnull,
    last,
    lit,
    max_by,
    shiftright,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from tallyhouse.functions.columns import ColumnOrName, first_match, sums
from tallyhouse.functions.dates import day_name, weekday
from tallyhouse.functions.money import percent, round_metric, sum_cents
from tallyhouse.functions.text import fold_case_and_accents
from tallyhouse.operators.amounts import with_cents
from tallyhouse.operators.bitmaps import PackedKeys
from tallyhouse.operators.patterns import cross_join_summaries, with_match_flag
from tallyhouse.operators.skew import salted_join
from tallyhouse.operators.spines import day_spine
from tallyhouse.plans import sales
from tallyhouse.plans.model import row_counts
from tallyhouse.runtime import broadcast_if_small, checkpoint
from tallyhouse.sources.schema import CALENDAR_PERIOD, Period
from tallyhouse.sources.star import Source, Star, shared

# Causes of negative line margin. Loading errors go to the systems team, below-cost discounts to the sales manager.
LOADING_ERROR = "error de carga (precio 0)"
BELOW_COST = "descuento por debajo del costo"

_ORPHAN_CHECKS = [
    "orders_without_customer",
    "lines_without_product",
    "orders_without_lines",
]
_LOSS_CAUSES = {"error": LOADING_ERROR, "discount": BELOW_COST}


def loss_cause() -> Column:
    """Classify the cause of a line's loss. Only meaningful for lines with a negative margin."""
    return when(col("precio_unitario") == 0, LOADING_ERROR).otherwise(BELOW_COST)


def dq_overview(spark: SparkSession, source: Source) -> DataFrame:
    """Return table row counts and the order date range in a single row."""
    star = Star.open(spark, source)
    date_range = star.orders.agg(
        F.min("fecha").alias("first_date"), F.max("fecha").alias("last_date")
    )
    return cross_join_summaries(row_counts(spark, star), date_range)


def dq_status_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Count orders by status and compute the non-billable percentage."""
    status = col("estado")
    is_delivered = sales.is_delivered()
    return Star.open(spark, source).orders.agg(
        count("*").alias("order_count"),
        count_if(is_delivered).alias("delivered"),
        count_if(status == "cancelado").alias("cancelled"),
        count_if(status == "pendiente").alias("pending"),
        percent(count_if(~is_delivered), count("*"), 2).alias("not_billable_pct"),
    )


def dq_missing_attribute(spark: SparkSession, source: Source) -> DataFrame:
    """Count customers with a null zone, which excludes them from all territory reports."""
    null_zone_count = count_if(isnull("zona"))
    return Star.open(spark, source).customers.agg(
        count("*").alias("customer_count"),
        count("zona").alias("with_zone"),
        null_zone_count.alias("without_zone"),
        percent(null_zone_count, count("*"), 2).alias("without_zone_pct"),
    )


def dq_zero_price(spark: SparkSession, source: Source) -> DataFrame:
    """Count zero-price lines and the orders they affect."""
    lines = Star.open(spark, source).lines
    zero_price_counts = lines.filter("precio_unitario = 0").agg(
        count("*").alias("zero_price_lines"),
        count_distinct("pedido_id").alias("zero_price_orders"),
    )
    return cross_join_summaries(
        zero_price_counts, lines.agg(count("*").alias("lines"))
    ).select(_zero_price_columns())


def dq_orphans(spark: SparkSession, source: Source) -> DataFrame:
    """Count orders without a customer, lines without a product and orders without lines, one row per check."""
    return _fact_audit_metrics(Star.open(spark, source)).unpivot(
        [], _ORPHAN_CHECKS, "control", "row_count"
    )


def audit_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Combine the overview, status mix, missing zone, zero-price and orphan checks into a single row."""
    star = Star.open(spark, source)
    return cross_join_summaries(
        dq_overview(spark, star),
        dq_status_mix(spark, star),
        dq_missing_attribute(spark, star),
        _fact_audit_metrics(star).select(*_zero_price_columns(), *_ORPHAN_CHECKS),
    )


def dq_overstatement(spark: SparkSession, source: Source) -> DataFrame:
    """Measure how much revenue is overstated when a report does not filter to delivered orders."""
    star = Star.open(spark, source)
    if star.is_sharing:
        totals = _fact_audit_metrics(star)
    else:
        orders = (
            _judged_orders(star)
            .filter("sound")
            .select("pedido_id", "sound", "delivered")
        )
        totals = sales.line_amounts_for_orders(star, orders).agg(*_net_totals())
    return totals.select(
        round_metric("net").alias("unfiltered_total"),
        round_metric("delivered_net").alias("delivered_total"),
        round_metric("undelivered_net").alias("overstatement"),
        percent(zeroifnull("undelivered_net"), "net", 2).alias("error_pct"),
    )


def dq_negative_margin(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize negative-margin lines by cause: loading error or below-cost discount."""
    star = Star.open(spark, source)
    if star.is_sharing:
        totals = _fact_audit_metrics(star)
    else:
        totals = (
            with_cents(star.lines)
            .filter("margin_cents < 0")
            .withColumns(_line_losses())
            .agg(*_loss_totals())
        )
    cause_structs = [
        struct(
            lit(cause).alias("cause"),
            col(f"{loss_type}_lines").alias("line_count"),
            round_metric(f"{loss_type}_loss").alias("lost_margin"),
        )
        for loss_type, cause in _LOSS_CAUSES.items()
    ]
    return totals.select(inline(array(cause_structs))).filter("line_count > 0")


def dq_inactive_days(
    spark: SparkSession, source: Source, *, period: Period = CALENDAR_PERIOD
) -> DataFrame:
    """Count calendar days with no orders, grouped by weekday."""
    order_days = Star.open(spark, source).orders.select("fecha").distinct()
    return (
        day_spine(spark, *period)
        .join(order_days, "fecha", "left_anti")
        .groupBy(weekday("fecha").alias("dia_semana"))
        .agg(count("*").alias("inactive_days"))
        .select(
            "dia_semana", day_name("dia_semana").alias("nombre_dia"), "inactive_days"
        )
    )


def dq_duplicate_names(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate business names, ignoring case and accents, and list their customer ids and towns."""
    customers = Star.open(spark, source).customers.withColumn(
        "name", fold_case_and_accents("razon_social")
    )
    towns = (
        customers.groupBy("name", fold_case_and_accents("localidad"))
        .agg(F.min("localidad").alias("spelling"))
        .groupBy("name")
        .agg(array_join(sort_array(collect_list("spelling")), ",").alias("towns"))
    )
    return (
        _find_duplicate_names(customers, "cliente_id", "razon_social")
        .join(towns, "name")
        .selectExpr(
            "first.cliente_id AS first_cliente_id",
            "first.razon_social",
            "copies AS customers",
            "ids",
            "towns",
        )
    )


def duplicate_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate product names, ignoring case and accents. Duplicates split a product's sales across ids."""
    products = Star.open(spark, source).products.withColumn(
        "name", fold_case_and_accents("nombre")
    )
    return _find_duplicate_names(products, "producto_id", "nombre").selectExpr(
        "first.producto_id AS first_producto_id",
        "first.nombre",
        "copies AS products",
        "ids",
    )


def duplicate_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Find likely duplicates among delivered orders with different ids, and the revenue each double-counts.

    Orders match on customer, date and lines, ignoring line numbers and costs. The lowest id in each group is
    treated as the original. Lines are only compared for orders that share a customer and date with another order.
    """
    star = Star.open(spark, source)
    blocking_keys = ["cliente_id", "fecha"]
    orders = sales.delivered_orders(star).select("pedido_id", *blocking_keys)
    multi_order_days = broadcast_if_small(
        orders.groupBy(blocking_keys).count().filter("count > 1")
    )
    candidates = checkpoint(orders.join(multi_order_days, blocking_keys, "left_semi"))
    # An order has at most 2**16 lines, which bounds the size of the collected list.
    sorted_lines = sort_array(
        collect_list(struct("producto_id", "cantidad", "price_cents", "discount_mils"))
    )
    order_signatures = checkpoint(
        PackedKeys(candidates.select("pedido_id"), "pedido_id")
        .join(with_cents(star.lines))
        .groupBy("pedido_id")
        .agg(
            sorted_lines.alias("content"),
            round_metric(sum_cents("net_cents"), 2).alias("amount"),
        )
        .join(candidates, "pedido_id")
        .withColumn("likeness", struct(*blocking_keys, "content"))
    )
    match_groups = order_signatures.groupBy("likeness").agg(
        F.min("pedido_id").alias("original_pedido_id"), count("*").alias("set_size")
    )
    line_count = size("content").cast("bigint").alias("line_count")
    return (
        salted_join(
            order_signatures,
            match_groups.filter("set_size > 1"),
            "likeness",
            by="pedido_id",
        )
        .filter("pedido_id <> original_pedido_id")
        .select(
            "pedido_id",
            "original_pedido_id",
            *blocking_keys,
            "set_size",
            line_count,
            "amount",
        )
    )


def zero_price_repair(spark: SparkSession, source: Source) -> DataFrame:
    """Propose a price for each delivered zero-price line and estimate the lost revenue.

    Uses the product's latest positive sale price on or before the order date, falling back to its list price. The
    as-of lookup runs over one row per product and day, so even a hot key's window is bounded by the number of days.
    """
    star = Star.open(spark, source)
    price = col("precio_unitario")
    lines = star.lines.join(sales.delivered_orders(star), "pedido_id")
    # Pack order id and line number into one number; a struct would turn the hash aggregate into a sort of all lines.
    ordering_key = when(price > 0, col("pedido_id") * Decimal(2**16) + col("linea"))
    as_of_window = (
        Window.partitionBy("producto_id")
        .orderBy("fecha")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prices = (
        lines.groupBy("producto_id", "fecha")
        .agg(
            max_by(price, ordering_key).alias("closing_price"),
            bool_or(price == 0).alias("needed"),
        )
        .withColumn(
            "last_price", last("closing_price", ignorenulls=True).over(as_of_window)
        )
        .filter("needed")
        .join(star.products, "producto_id", "left")
        .select("producto_id", "fecha", "last_price", "precio_lista")
    )
    proposed_price = coalesce("last_price", "precio_lista")
    price_source = first_match(
        {"sale": isnotnull("last_price"), "list": isnotnull("precio_lista")}, "none"
    )
    return (
        lines.filter(price == 0)
        .join(prices, ["producto_id", "fecha"])
        .select(
            "pedido_id",
            "linea",
            "producto_id",
            "fecha",
            proposed_price.alias("proposed_price"),
            price_source.alias("price_source"),
            round_metric(
                col("cantidad") * proposed_price * (1 - col("descuento_pct")), 2
            ).alias("lost_revenue"),
        )
    )


@shared
def _fact_audit_metrics(star: Star) -> DataFrame:
    """Compute all audit metrics for lines and orders as a single row, scanning each table once."""
    loss_columns = _line_losses()
    has_product = col("listed")
    net_cents = col("net_cents")
    order_metrics = (
        with_match_flag(with_cents(star.lines), star.products, "producto_id", "listed")
        .withColumns(loss_columns)
        .groupBy("pedido_id")
        .agg(
            count("*").alias("lines"),
            count_if(col("price_cents") == 0).alias("free"),
            count_if(~has_product).alias("unlisted"),
            F.sum(when(has_product, net_cents)).alias("net_cents"),
            *sums(*loss_columns),
        )
    )
    return order_metrics.join(_judged_orders(star), "pedido_id", "full").agg(
        *sums("lines"),
        zeroifnull(F.sum("free")).alias("zero_price_lines"),
        count_if(col("free") > 0).alias("zero_price_orders"),
        count_if(~col("known_customer")).alias("orders_without_customer"),
        zeroifnull(F.sum("unlisted")).alias("lines_without_product"),
        count_if(isnull("lines")).alias("orders_without_lines"),
        *_net_totals(),
        *_loss_totals(),
    )


def _judged_orders(star: Star) -> DataFrame:
    """Return all orders with the flags ``delivered`` and ``sound`` (the referenced seller and customer both exist)."""
    orders = with_match_flag(star.orders, star.sellers, "vendedor_id", "known_seller")
    return with_match_flag(
        orders, star.customers, "cliente_id", "known_customer"
    ).withColumns(
        {
            "delivered": sales.is_delivered(),
            "sound": col("known_seller") & col("known_customer"),
        }
    )


def _net_totals() -> list[Column]:
    net_cents = when(col("sound"), col("net_cents"))
    is_delivered = col("delivered")
    return [
        sum_cents(net_cents).alias("net"),
        sum_cents(when(is_delivered, net_cents)).alias("delivered_net"),
        sum_cents(when(~is_delivered, net_cents)).alias("undelivered_net"),
    ]


def _line_losses() -> dict[str, Column]:
    """Build two line-level columns per loss type: an indicator and the loss in cents."""
    margin, columns = col("margin_cents"), {}
    for loss_type, cause in _LOSS_CAUSES.items():
        is_loss = (margin < 0) & (loss_cause() == cause)
        columns |= {
            f"{loss_type}_lines": is_loss.cast("int"),
            f"{loss_type}_cents": when(is_loss, margin),
        }
    return columns


def _loss_totals() -> list[Column]:
    line_counts = sums(*(f"{loss_type}_lines" for loss_type in _LOSS_CAUSES))
    return [
        *line_counts,
        *(
            sum_cents(f"{loss_type}_cents").alias(f"{loss_type}_loss")
            for loss_type in _LOSS_CAUSES
        ),
    ]


def _zero_price_columns() -> list[ColumnOrName]:
    return [
        "zero_price_lines",
        percent("zero_price_lines", "lines", 3).alias("zero_price_pct"),
        "zero_price_orders",
    ]


def _find_duplicate_names(
    df: DataFrame, id_column: str, raw_name_column: str
) -> DataFrame:
    """Return each duplicated ``name`` with its lowest-id row (``first``), row count (``copies``) and sorted ``ids``.

    Ids are sorted and concatenated in blocks of 65,536, so the final aggregation for a very common name only has to
    combine one string per block.
    """
    return (
        df.groupBy("name", shiftright(id_column, 16).alias("block"))
        .agg(
            F.min(struct(id_column, raw_name_column)).alias("first"),
            count("*").alias("copies"),
            array_join(
                sort_array(collect_list(id_column)).cast("array<string>"), ","
            ).alias("ids"),
        )
        .groupBy("name")
        .agg(
            F.min("first").alias("first"),
            *sums("copies"),
            array_join(
                sort_array(collect_list(struct("block", "ids")))["ids"], ","
            ).alias("ids"),
        )
        .filter("copies > 1")
    )
