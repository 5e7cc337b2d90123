"""Revenue and profitability reports by product and category."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    desc,
    expr,
    lag,
    posexplode,
    quarter,
    sequence,
    signum,
    when,
)

from tallyhouse.functions.columns import Label, integer_divide, sums
from tallyhouse.functions.dates import month_label
from tallyhouse.functions.money import (
    percent,
    ratio,
    round_metric,
    sum_cents,
    truncated_ratio,
)
from tallyhouse.operators.amounts import with_cents
from tallyhouse.operators.patterns import distinct_pairs, top_per_group
from tallyhouse.operators.ranking import rank_rows, with_ranks
from tallyhouse.plans import sales
from tallyhouse.runtime import checkpoint
from tallyhouse.sources.star import Source, Star

# Maps each output column of the category pivot to its shop type.
PIVOT_SHOP_TYPES = {
    "kiosco": "Kiosco",
    "almacen": "Almacén",
    "autoservicio": "Autoservicio",
    "minimercado": "Minimercado",
    "supermercado": "Supermercado",
}


def top_products(spark: SparkSession, source: Source, *, top: int = 15) -> DataFrame:
    """Return the top products by revenue rounded to whole currency units, with margin and share of total revenue."""
    return (
        _with_total_revenue(sales.product_sales(Star.open(spark, source)))
        .select(
            "producto_id",
            "producto",
            "categoria",
            "units",
            round_metric("revenue").alias("revenue"),
            round_metric("margin").alias("margin"),
            percent("margin", "revenue").alias("margin_pct"),
            percent("revenue", "total_revenue", 2).alias("share_pct"),
        )
        .orderBy(desc("revenue"), "producto_id")
        .limit(top)
    )


def top_n_per_category(
    spark: SparkSession, source: Source, *, top: int = 3
) -> DataFrame:
    """Return the top products by revenue in each category, with their share of category revenue."""
    products = sales.product_sales(Star.open(spark, source))
    category_totals = products.groupBy("categoria").agg(
        F.sum("revenue").alias("category_revenue")
    )
    return (
        top_per_group(products, ["categoria"], [desc("revenue"), "producto_id"], top)
        .join(category_totals, "categoria")
        .select(
            "producto_id",
            "categoria",
            "place",
            "producto",
            round_metric("revenue").alias("revenue"),
            percent("revenue", "category_revenue").alias("category_share_pct"),
        )
    )


def top_units_per_category(
    spark: SparkSession, source: Source, *, top: int = 2
) -> DataFrame:
    """Return the top products by units sold in each category."""
    products = sales.product_sales(Star.open(spark, source))
    top_by_units = top_per_group(
        products, ["categoria"], [desc("units"), "producto_id"], top
    )
    return top_by_units.select("producto_id", "categoria", "place", "producto", "units")


def rank_family(spark: SparkSession, source: Source) -> DataFrame:
    """Rank all sold products by distinct customer count, returning row number, rank and dense rank."""
    star = Star.open(spark, source)
    customer_counts = (
        distinct_pairs(sales.billable_lines(star), "cliente_id", "producto_id")
        .groupBy("producto_id")
        .agg(count("*").alias("customers"))
        .join(sales.catalogue(star), "producto_id")
    )
    return rank_rows(
        with_ranks(customer_counts, "customers"), [desc("customers"), "producto_id"]
    ).select(
        "producto_id",
        "producto",
        "customers",
        "place",
        col("customers_rank").alias("shared_place"),
        col("customers_dense_rank").alias("dense_place"),
    )


def low_margin_leaders(spark: SparkSession, source: Source) -> DataFrame:
    """Find products in the top revenue quartile below the company margin rate, and estimate the gain from repricing."""
    products = sales.product_sales(Star.open(spark, source))
    revenue, margin, total_revenue, total_margin = map(
        col, ("revenue", "margin", "total_revenue", "total_margin")
    )
    in_top_quartile = col("place") > col("total_rows") - integer_divide("total_rows", 4)
    # Margin at the company-wide rate minus actual margin, scaled by total revenue.
    scaled_shortfall = revenue * total_margin - margin * total_revenue
    return (
        rank_rows(products, ["revenue", "producto_id"], running=["revenue", "margin"])
        .filter(in_top_quartile)
        .filter(signum(scaled_shortfall) * signum(revenue) * signum(total_revenue) > 0)
        .withColumn("shortfall", truncated_ratio(scaled_shortfall, total_revenue))
        .select(
            "producto_id",
            "producto",
            "categoria",
            round_metric(revenue).alias("revenue"),
            percent(margin, revenue).alias("margin_pct"),
            percent(total_margin, total_revenue).alias("company_margin_pct"),
            percent(-col("shortfall"), revenue).alias("gap_points"),
            round_metric("shortfall").alias("potential_margin"),
        )
    )


def category_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Sum net line amounts by category, regardless of order status."""
    star = Star.open(spark, source)
    return (
        with_cents(star.lines)
        .groupBy("producto_id")
        .agg(sum_cents("net_cents").alias("revenue"))
        .join(star.products, "producto_id")
        .groupBy("categoria")
        .agg(round_metric(F.sum("revenue"), 2).alias("revenue"))
    )


def category_share(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize sold product count, revenue, margin rate and share of total revenue per category."""
    products = sales.product_sales(Star.open(spark, source))
    category_totals = products.groupBy("categoria").agg(
        count("*").alias("products"), *sums("revenue", "margin")
    )
    return _with_total_revenue(category_totals).select(
        "categoria",
        "products",
        round_metric("revenue").alias("revenue"),
        percent("margin", "revenue").alias("margin_pct"),
        percent("revenue", "total_revenue").alias("share_pct"),
    )


def category_channel_pivot(spark: SparkSession, source: Source) -> DataFrame:
    """Pivot category revenue by shop type. ``total`` also includes shop types that have no pivot column."""
    return (
        sales.product_sales_by(Star.open(spark, source), canal=col("canal"))
        .groupBy("categoria")
        .agg(
            *_revenue_pivot_columns("canal", PIVOT_SHOP_TYPES),
            round_metric(F.sum("revenue")).alias("total"),
        )
    )


def category_quarter_pivot(spark: SparkSession, source: Source) -> DataFrame:
    """Pivot category revenue by calendar quarter, aggregated across all years."""
    return (
        sales.product_sales_by(Star.open(spark, source), quarter=quarter("fecha"))
        .groupBy("categoria")
        .agg(*_revenue_pivot_columns("quarter", {"q1": 1, "q2": 2, "q3": 3, "q4": 4}))
    )


def price_volume_bridge(spark: SparkSession, source: Source) -> DataFrame:
    """Decompose the year-over-year change in monthly category revenue into volume, price and assortment effects.

    Volume and price effects cover products with units sold in both months. The assortment effect is the
    residual, so the three effects sum to the total change.
    """
    join_keys = ["categoria", "producto_id", "month"]
    monthly_sales = checkpoint(
        sales.product_month_sales(Star.open(spark, source)).select(
            *join_keys, "units", "revenue"
        )
    )
    prior_year_sales = monthly_sales.withColumn("month", add_months("month", 12)).toDF(
        *join_keys, "base_units", "base_revenue"
    )

    units, revenue, base_units, base_revenue = map(
        col, ("units", "revenue", "base_units", "base_revenue")
    )
    is_comparable = (units > 0) & (base_units > 0)
    volume_effect = ratio(base_revenue * (units - base_units), base_units, 2)
    return (
        monthly_sales.join(prior_year_sales, join_keys, "full")
        .groupBy("categoria", "month")
        .agg(
            *sums("revenue", "base_revenue"),
            F.sum(when(is_comparable, volume_effect).otherwise(0)).alias("volume"),
            F.sum(when(is_comparable, revenue - base_revenue).otherwise(0)).alias(
                "like_for_like"
            ),
        )
        .dropna(subset=["revenue", "base_revenue"])
        .select(
            "categoria",
            month_label("month").alias("anio_mes"),
            round_metric(base_revenue, 2).alias("base_revenue"),
            round_metric(revenue, 2).alias("revenue"),
            round_metric("volume", 2).alias("volume_effect"),
            round_metric(col("like_for_like") - col("volume"), 2).alias("price_effect"),
            round_metric(revenue - base_revenue - col("like_for_like"), 2).alias(
                "assortment_effect"
            ),
        )
    )


def product_month_series(spark: SparkSession, source: Source) -> DataFrame:
    """Build a monthly time series per product, zero-filling missing months so lags align with the calendar."""
    star = Star.open(spark, source)
    monthly_sales = checkpoint(
        sales.product_month_sales(star).select(
            "producto_id", "month", "units", "revenue"
        )
    )
    months = monthly_sales.agg(
        sequence(F.min("month"), F.max("month"), expr("INTERVAL 1 MONTH"))
    ).scalar()
    product_window = Window.partitionBy("producto_id").orderBy("month")
    month_index = col("step")
    last_non_decline_index = F.max(
        when(col("units") < col("units_prev_month"), 0).otherwise(month_index)
    ).over(product_window)
    return (
        star.products.withColumn("months", months)
        .select("producto_id", posexplode("months").alias("step", "month"))
        .join(monthly_sales, ["producto_id", "month"], "left")
        .fillna(0, ["units", "revenue"])
        .withColumn("units_prev_month", lag("units", 1).over(product_window))
        .select(
            "producto_id",
            month_label("month").alias("anio_mes"),
            "units",
            round_metric("revenue", 2).alias("revenue"),
            "units_prev_month",
            lag("units", 12).over(product_window).alias("units_prev_year"),
            (month_index - last_non_decline_index).alias("falls_in_a_row"),
        )
    )


def _with_total_revenue(totals: DataFrame) -> DataFrame:
    totals = checkpoint(totals)
    return totals.withColumn("total_revenue", totals.agg(F.sum("revenue")).scalar())


def _revenue_pivot_columns(
    pivot_column: str, values: Mapping[str, Label]
) -> list[Column]:
    """Build one revenue sum for each of the ``values`` of ``pivot_column``; the sum is null if no rows match."""
    key = col(pivot_column)
    revenue = col("revenue")
    return [
        round_metric(F.sum(when(key == value, revenue))).alias(name)
        for name, value in values.items()
    ]
