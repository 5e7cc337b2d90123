"""Approximate dashboard metrics from mergeable sketches, which shuffle a few KB per group instead of raw rows."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    date_add,
    date_format,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    posexplode,
    quarter,
    sequence,
    size,
    stack,
    struct,
    trunc,
    when,
    zeroifnull,
)

from tallyhouse.functions.columns import integer_divide
from tallyhouse.functions.dates import month_label, month_start
from tallyhouse.functions.money import from_cents, round_metric
from tallyhouse.plans import sales
from tallyhouse.sources.star import Source, Star

# 2**14 registers give a standard error of 0.8%, and nearly exact counts up to about a thousand.
_HLL_PRECISION = 14


def approx_active_customers(
    spark: SparkSession, source: Source, *, days: int = 90
) -> DataFrame:
    """Count delivered orders and estimate distinct customers over the trailing ``days``, per day and order channel.

    The calendar is split into blocks of the window length. Each window is then a suffix of one block plus a prefix
    of the next, so two cumulative unions per day replace a union of every daily sketch in the window.
    """
    orders = sales.delivered_orders(Star.open(spark, source))
    daily = orders.groupBy("canal_venta", "fecha").agg(
        count("*").alias("orders"), _customer_sketch()
    )
    calendar = (
        orders.select("canal_venta")
        .distinct()
        .withColumn(
            "days", orders.agg(sequence(F.min("fecha"), F.max("fecha"))).scalar()
        )
        .select(
            "canal_venta",
            size("days").alias("day_count"),
            posexplode("days").alias("day", "fecha"),
        )
    )

    def accumulate_in_block(ordering: Column) -> Column:
        window = (
            Window.partitionBy("canal_venta", "block")
            .orderBy(ordering)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        sketch = hll_union_agg("sketch").over(window)
        return struct(
            F.sum("orders").over(window).alias("orders"), sketch.alias("sketch")
        )

    day, partial_agg = col("day"), col("part")
    window_end = when(
        (day % days > 0) & (day + days <= col("day_count")), date_add("fecha", days - 1)
    )
    return (
        calendar.join(daily, ["canal_venta", "fecha"], "left")
        .withColumn("block", integer_divide(day, days))
        .withColumns(
            {
                "up_to_day": accumulate_in_block(day.asc()),
                "from_day": accumulate_in_block(day.desc()),
            }
        )
        .select(
            "canal_venta",
            stack(lit(2), "fecha", "up_to_day", window_end, "from_day").alias(
                "fecha", "part"
            ),
        )
        .filter("fecha IS NOT NULL")
        .groupBy("fecha", "canal_venta")
        .agg(
            zeroifnull(F.sum(partial_agg["orders"])).alias("orders"),
            _estimate_distinct(
                when(partial_agg["orders"] > 0, partial_agg["sketch"])
            ).alias("active_customers"),
        )
    )


def approx_ticket_percentiles(
    spark: SparkSession, source: Source, *, accuracy: int = 1000
) -> DataFrame:
    """Estimate median and p90 order value per shop type and month, with relative rank error ``1 / accuracy``."""
    return (
        sales.tickets(Star.open(spark, source))
        .groupBy("canal", month_start("fecha").alias("month"))
        .agg(
            count("*").alias("orders"),
            percentile_approx("net_cents", [0.5, 0.9], accuracy).alias("cents"),
        )
        .select(
            "canal",
            month_label("month").alias("anio_mes"),
            "orders",
            round_metric(from_cents(get("cents", 0)), 2).alias("median_ticket"),
            round_metric(from_cents(get("cents", 1)), 2).alias("p90_ticket"),
        )
    )


def approx_product_reach(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each product's distinct customers per quarter, per year and overall.

    Only quarterly sketches are built from the order lines; longer periods are unions of those sketches.
    """
    star = Star.open(spark, source)
    year = date_format("start", "yyyy")
    periods = array(
        concat_ws("-Q", year, quarter("start").cast("string")), year, lit("all")
    )
    return (
        sales.billable_lines(star)
        .groupBy("producto_id", trunc("fecha", "quarter").alias("start"))
        .agg(count("*").alias("lines"), _customer_sketch())
        .join(star.products.select("producto_id"), "producto_id")
        .withColumn("period", explode(periods))
        .groupBy("producto_id", "period")
        .agg(
            F.sum("lines").alias("line_count"),
            _estimate_distinct(col("sketch")).alias("customers"),
        )
    )


def _customer_sketch() -> Column:
    return hll_sketch_agg("cliente_id", _HLL_PRECISION).alias("sketch")


def _estimate_distinct(sketches: Column) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketches))
