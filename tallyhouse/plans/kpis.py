"""Sales KPIs by period, seller and channel.

Unpartitioned windows in this module run over one row per month or day, regardless of fact table size.
"""

from calendar import monthrange
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    datediff,
    desc,
    explode,
    grouping,
    isnull,
    lag,
    lit,
    zeroifnull,
)

from tallyhouse.functions.columns import ColumnOrName, first_match, integer_divide, sums
from tallyhouse.functions.dates import (
    day_name,
    month_label,
    month_name,
    month_start,
    weekday,
)
from tallyhouse.functions.money import (
    change_percent,
    from_cents,
    percent,
    ratio,
    ratio_sort_key,
    round_metric,
    subtotal_cents,
    sum_cents,
    sum_subtotals,
)
from tallyhouse.operators.amounts import with_cents
from tallyhouse.operators.patterns import merge_spans
from tallyhouse.operators.quantiles import values_at_positions
from tallyhouse.operators.ranking import with_ranks
from tallyhouse.plans import sales
from tallyhouse.runtime import spread
from tallyhouse.sources.schema import ORDERS
from tallyhouse.sources.star import Source, Star


def sales_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize all-time sales in one row: active customers, orders, units, revenue, margin and mean order value."""
    return sales.sales_and_customers_by(Star.open(spark, source)).select(
        "active_customers",
        zeroifnull("orders").alias("orders"),
        "units",
        round_metric("revenue", 2).alias("revenue"),
        round_metric("margin", 2).alias("margin"),
        percent("margin", "revenue").alias("margin_pct"),
        ratio("revenue", "orders").alias("mean_ticket"),
    )


def kpi_monthly_board(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly dashboard KPIs with revenue growth, moving average and running total.

    MoM and YoY growth use lags of 1 and 12 rows; months without sales have no row and are skipped.
    """
    by_month = Window.orderBy("month")
    moving_window = by_month.rowsBetween(-2, 0)
    running_window = by_month.rowsBetween(Window.unboundedPreceding, 0)
    return sales.sales_and_customers_by(
        Star.open(spark, source), month=month_start("fecha")
    ).select(
        month_label("month").alias("anio_mes"),
        "orders",
        "active_customers",
        round_metric("revenue").alias("revenue"),
        ratio("revenue", "orders").alias("mean_ticket"),
        percent("margin", "revenue").alias("margin_pct"),
        change_percent("revenue", _lag_by_month("revenue", 1)).alias("mom_pct"),
        change_percent("revenue", _lag_by_month("revenue", 12)).alias("yoy_pct"),
        ratio(
            F.sum("revenue").over(moving_window), count("*").over(moving_window)
        ).alias("moving_avg_3m"),
        round_metric(F.sum("revenue").over(running_window)).alias("running_revenue"),
    )


def kpi_monthly_view(spark: SparkSession, source: Source) -> DataFrame:
    """Return the canonical monthly KPIs for dashboards and register the ``kpi_monthly_view`` temp view."""
    view = sales.sales_and_customers_by(
        Star.open(spark, source), month=month_start("fecha")
    ).select(
        month_label("month").alias("anio_mes"),
        F.year("month").alias("anio"),
        F.month("month").alias("mes"),
        "orders",
        "active_customers",
        "units",
        round_metric("gross", 2).alias("gross_revenue"),
        round_metric("revenue", 2).alias("revenue"),
        round_metric(col("gross") - col("revenue"), 2).alias("discounts"),
        round_metric("margin", 2).alias("margin"),
        percent("margin", "revenue", 2).alias("margin_pct"),
        ratio("revenue", "orders", 2).alias("mean_ticket"),
    )
    view.createOrReplaceTempView("kpi_monthly_view")
    return view


def growth_real_vs_nominal(spark: SparkSession, source: Source) -> DataFrame:
    """Compare monthly YoY changes (12-row lag) in revenue and units to distinguish real growth from inflation."""
    base_units = _lag_by_month("units", 12)
    growth_type = first_match(
        {
            "sin base": base_units.isNull(),
            "crecimiento real": col("units") > base_units,
        },
        "crecimiento solo nominal",
    )
    return sales.sales_by_period(
        Star.open(spark, source), month=month_start("fecha")
    ).select(
        month_label("month").alias("anio_mes"),
        change_percent("revenue", _lag_by_month("revenue", 12)).alias(
            "revenue_change_pct"
        ),
        change_percent("units", base_units).alias("units_change_pct"),
        growth_type.alias("verdict"),
    )


def mom_variation(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly revenue with its absolute and percentage change from the previous month with sales."""
    revenue = col("revenue")
    prev_revenue = _lag_by_month("revenue", 1)
    return sales.sales_by_period(
        Star.open(spark, source), month=month_start("fecha")
    ).select(
        month_label("month").alias("anio_mes"),
        round_metric(revenue).alias("revenue"),
        round_metric(revenue - prev_revenue).alias("difference"),
        change_percent(revenue, prev_revenue).alias("change_pct"),
    )


def seasonality_index(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each calendar month's revenue share and seasonal index (mean month = 100) across all years."""
    revenue = col("revenue")
    all_months = Window.partitionBy()
    total = F.sum(revenue).over(all_months)
    return sales.sales_by_period(Star.open(spark, source), mes=F.month("fecha")).select(
        "mes",
        month_name("mes").alias("nombre_mes"),
        round_metric(revenue).alias("revenue"),
        percent(revenue, total).alias("share_pct"),
        percent(revenue * count("*").over(all_months), total, 0).alias(
            "seasonal_index"
        ),
    )


def weekday_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate orders and revenue by day of week."""
    weekday_totals = (
        sales.tickets(Star.open(spark, source))
        .groupBy(weekday("fecha").alias("dia_semana"))
        .agg(count("*").alias("orders"), sum_cents("net_cents").alias("revenue"))
    )
    return weekday_totals.select(
        "dia_semana",
        day_name("dia_semana").alias("nombre_dia"),
        "orders",
        round_metric("revenue").alias("revenue"),
        percent("orders", F.sum("orders").over(Window.partitionBy())).alias(
            "orders_pct"
        ),
    )


def running_total_year(
    spark: SparkSession, source: Source, *, year: int = 2025
) -> DataFrame:
    """Return daily revenue and its running total for one calendar year."""
    star = Star.open(spark, source)
    orders = star.orders.filter(
        col("fecha").between(date(year, 1, 1), date(year, 12, 31))
    )
    running_window = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return sales.sales_by_period(
        star.with_tables({ORDERS.name: orders}), day=col("fecha")
    ).select(
        col("day").alias("fecha"),
        round_metric("revenue").alias("revenue"),
        round_metric(F.sum("revenue").over(running_window)).alias("running_revenue"),
    )


def sales_streaks(spark: SparkSession, source: Source, *, top: int = 3) -> DataFrame:
    """Return the longest streaks of consecutive days with a delivered order."""
    orders = sales.delivered_orders(Star.open(spark, source))
    days = orders.selectExpr("fecha AS first_day", "fecha AS last_day").distinct()
    return (
        merge_spans(days, within=(), max_gap_days=1)
        .withColumn(
            "streak_days", (datediff("last_day", "first_day") + 1).cast("bigint")
        )
        .orderBy(desc("streak_days"), "first_day")
        .limit(top)
    )


def seller_scoreboard(spark: SparkSession, source: Source) -> DataFrame:
    """Compute sales KPIs per seller and rank sellers by revenue and by margin percentage."""
    star = Star.open(spark, source)
    totals = (
        sales.sales_and_customers_by(star, vendedor_id="vendedor_id")
        .drop("units", "gross")
        .join(star.sellers, "vendedor_id")
        .withColumn("profitability", ratio_sort_key("margin", "revenue"))
    )
    return with_ranks(totals, "revenue", "profitability").select(
        "vendedor_id",
        col("nombre").alias("vendedor"),
        col("zona").alias("zona_vendedor"),
        "active_customers",
        "orders",
        round_metric("revenue").alias("revenue"),
        ratio("revenue", "orders").alias("mean_ticket"),
        percent("margin", "revenue").alias("margin_pct"),
        col("revenue_rank").alias("revenue_place"),
        col("profitability_rank").alias("margin_place"),
    )


def median_p90(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the exact median and nearest-rank 90th percentile of order value for each shop type."""
    n = col("n")
    stats = values_at_positions(
        sales.tickets(Star.open(spark, source)),
        "canal",
        "net_cents",
        lower_middle=integer_divide(n + 1, 2),
        upper_middle=integer_divide(n, 2) + 1,
        ninth_decile=integer_divide(9 * n + 9, 10),
    )
    return stats.select(
        "canal",
        n.alias("orders"),
        round_metric(
            (from_cents("lower_middle") + from_cents("upper_middle")) * Decimal("0.5")
        ).alias("median_ticket"),
        round_metric(from_cents("ninth_decile")).alias("p90_ticket"),
    )


def channel_reach(
    spark: SparkSession, source: Source, *, channel: str = "Web"
) -> DataFrame:
    """Count orders and distinct customers for one order channel, regardless of order status."""
    orders = Star.open(spark, source).orders.filter(col("canal_venta") == channel)
    return orders.agg(
        count("*").alias("orders"), count_distinct("cliente_id").alias("customers")
    )


def month_count(
    spark: SparkSession, source: Source, *, year: int = 2026, month: int = 7
) -> DataFrame:
    """Count the orders in one month. The filter must be a date range for predicate pushdown to apply."""
    first_day = date(year, month, 1)
    orders = Star.open(spark, source).orders_between(
        first_day, first_day.replace(day=monthrange(year, month)[1])
    )
    return orders.agg(
        month_label(lit(first_day)).alias("anio_mes"), count("*").alias("orders")
    )


def sales_cube(spark: SparkSession, source: Source) -> DataFrame:
    """Compute KPIs for every combination of month, category and customer zone, with all subtotals.

    ``total_level`` is a bitmask of the rolled-up dimensions: 4 for month, 2 for category and 1 for zone. A plain
    cube with two distinct counts would expand each line into 24 rows. Since an order has one month and a customer
    one zone, each total is instead computed at the coarsest grain at which its distinct counts are additive.
    """
    star = Star.open(spark, source)
    per_order = (
        with_cents(star.lines)
        .join(sales.catalogue(star), "producto_id")
        .transform(spread, "pedido_id", row_count=star.lines.count())
        .withColumn("categoria", _explode_with_total("categoria"))
        .groupBy("pedido_id", "categoria")
        .agg(F.sum("cantidad").alias("units"), *sums("net_cents", "margin_cents"))
        .join(sales.delivered_orders_with_seller(star), "pedido_id")
    )
    per_customer = (
        per_order.withColumn("month", _explode_with_total(month_start("fecha")))
        .groupBy("cliente_id", "month", "categoria")
        .agg(
            count("*").alias("orders"),
            *sums("units"),
            subtotal_cents("net_cents").alias("revenue"),
            subtotal_cents("margin_cents").alias("margin"),
        )
        .join(star.customers, "cliente_id")
    )
    per_zone = per_customer.groupBy("month", "categoria", "zona").agg(
        count("*").alias("active_customers"),
        *sums("orders", "units"),
        sum_subtotals("revenue").alias("revenue"),
        sum_subtotals("margin").alias("margin"),
    )
    total_level = (
        4 * isnull("month").cast("int")
        + 2 * isnull("categoria").cast("int")
        + col("all_zones")
    )
    return (
        per_zone.groupingSets(
            [("month", "categoria", "zona"), ("month", "categoria")],
            "month",
            "categoria",
            "zona",
        )
        .agg(
            grouping("zona").alias("all_zones"),
            *sums("orders", "active_customers", "units", "revenue", "margin"),
        )
        .select(
            total_level.alias("total_level"),
            month_label("month").alias("anio_mes"),
            "categoria",
            "zona",
            "orders",
            "active_customers",
            "units",
            round_metric("revenue", 2).alias("revenue"),
            round_metric("margin", 2).alias("margin"),
        )
    )


def _lag_by_month(metric: str, offset: int) -> Column:
    return lag(metric, offset).over(Window.orderBy("month"))


def _explode_with_total(key: ColumnOrName) -> Column:
    """Explode each row into two: one with its own ``key`` and one with a null key representing the total."""
    return explode(array(key, lit(None)))
