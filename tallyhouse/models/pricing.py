"""Least-squares fits of prices and discounts. Both have a closed form, so all groups are fitted in one pass."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    lit,
    ln,
    regr_intercept,
    regr_slope,
    try_divide,
    when,
)

from tallyhouse.functions.columns import sums
from tallyhouse.functions.dates import months_apart
from tallyhouse.plans import sales
from tallyhouse.sources.schema import CALENDAR_PERIOD
from tallyhouse.sources.star import Source, Star

_MILS_PER_POINT = 10


def price_drift_fit(
    spark: SparkSession, source: Source, *, base_month: date = CALENDAR_PERIOD[0]
) -> DataFrame:
    """Fit each product's price in ``base_month`` and its monthly growth factor, to separate inflation from growth.

    A factor of 1.012 means a 1.2% increase per month. Products need positive prices in at least two distinct months.
    """
    star = Star.open(spark, source)
    month = col("month")
    log_price = ln("precio_unitario")
    return (
        sales.billable_lines_by(star, month=months_apart(lit(base_month), "fecha"))
        .filter("precio_unitario > 0")
        .groupBy("producto_id")
        .agg(
            count("*").alias("line_count"),
            exp(regr_intercept(log_price, month)).alias("base_price"),
            exp(regr_slope(log_price, month)).alias("monthly_factor"),
            (F.min(month) < F.max(month)).alias("months_differ"),
        )
        .filter("months_differ")
        .join(star.products, "producto_id")
        .select("producto_id", "line_count", "base_price", "monthly_factor")
    )


def discount_response_fit(
    spark: SparkSession, source: Source, *, points: float = 10.0
) -> DataFrame:
    """Estimate each category's quantity multiplier for an extra ``points`` percentage points of discount.

    Large shops get larger discounts and also order larger quantities, so each channel has its own intercept (a fixed
    effect) and the slope is pooled from within-channel variation. The result measures association, not causation.
    """
    star = Star.open(spark, source)
    # Keep the discount as a decimal so that a channel with a single discount has a variance of exactly zero.
    n = col("n")
    x = col("discount_mils").cast("decimal(4,0)")
    y = col("log_units")
    sum_squares = col("spread")
    slope_per_mil = try_divide(
        F.sum(when(sum_squares > 0, col("covariation"))), F.sum(sum_squares)
    )
    return (
        sales.billable_lines_by(star, canal=col("canal"))
        .filter("cantidad > 0 AND precio_unitario > 0")
        .groupBy("producto_id", "canal", "discount_mils")
        .agg(count("*").alias("n"), F.sum(ln("cantidad")).alias("log_units"))
        .join(star.products, "producto_id")
        .groupBy("categoria", "canal")
        .agg(
            *sums("n"),
            (
                (F.sum(n) * F.sum(n * x * x) - F.sum(n * x) * F.sum(n * x)).cast(
                    "double"
                )
                / F.sum(n)
            ).alias("spread"),
            (F.sum(x * y) - F.sum(n * x) * F.sum(y) / F.sum(n)).alias("covariation"),
        )
        .groupBy("categoria")
        .agg(
            F.sum(n).alias("line_count"),
            exp(slope_per_mil * _MILS_PER_POINT * points).alias("quantity_factor"),
        )
        .filter("quantity_factor IS NOT NULL")
    )
