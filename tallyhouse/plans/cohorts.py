"""Cohort analysis: customer retention and lifetime value by month of first delivered order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_contains,
    array_max,
    col,
    collect_set,
    count,
    count_if,
    explode,
    when,
)

from tallyhouse.functions.dates import month_label, month_start
from tallyhouse.functions.money import percent, ratio, round_metric
from tallyhouse.plans import sales
from tallyhouse.sources.star import Source, Star, shared


def cohort_counts(
    spark: SparkSession, source: Source, *, ages: Sequence[int] = (0, 1, 2, 3, 6, 12)
) -> DataFrame:
    """Count each cohort's active customers at each month offset in ``ages``."""
    cohorts = (
        _active_months(Star.open(spark, source))
        .groupBy("cohort")
        .agg(*_retention_counts(ages))
    )
    return cohorts.withColumn("cohort", month_label("cohort"))


def cohort_retention_pct(
    spark: SparkSession, source: Source, *, ages: Sequence[int] = (1, 3, 6, 12)
) -> DataFrame:
    """Return the cohort retention matrix as percentages.

    Months after the last observed month are null rather than 0, except for month 1, which is always populated.
    """

    def retention_column(age: int) -> Column:
        retained_pct = percent(f"m{age}", "new_customers")
        is_observed = add_months("cohort", age) <= col("last_month")
        return (retained_pct if age == 1 else when(is_observed, retained_pct)).alias(
            f"month_{age}_pct"
        )

    return (
        _active_months(Star.open(spark, source))
        .groupBy("cohort")
        .agg(
            count("*").alias("new_customers"),
            F.max(array_max("months")).alias("seen"),
            *_retention_counts(ages),
        )
        .withColumn("last_month", F.max("seen").over(Window.partitionBy()))
        .select(
            month_label("cohort").alias("cohort"),
            "new_customers",
            *map(retention_column, ages),
        )
    )


def customer_flow(spark: SparkSession, source: Source) -> DataFrame:
    """Count active, new, retained, reactivated and churning (inactive the next month) customers per month.

    ``retained`` is null for months in which every active customer is new.
    """
    is_new = col("month") == col("cohort")
    was_active_prev_month = _is_active("month", -1)
    return (
        _active_months(Star.open(spark, source))
        .withColumn("month", explode("months"))
        .groupBy(col("month").alias("anio_mes"))
        .agg(
            count("*").alias("active"),
            count_if(is_new).alias("new_customers"),
            F.sum(when(~is_new, was_active_prev_month.cast("int"))).alias("retained"),
            count_if(~is_new & ~was_active_prev_month).alias("reactivated"),
            count_if(~_is_active("month", 1)).alias("leaving"),
        )
        .withColumn("anio_mes", month_label("anio_mes"))
    )


def cohort_value(spark: SparkSession, source: Source) -> DataFrame:
    """Compute mean lifetime orders, revenue and margin per cohort, over customers with sales."""
    star = Star.open(spark, source)
    customer_count = count("*")
    return (
        sales.customer_sales(star)
        .join(_active_months(star), "cliente_id")
        .groupBy("cohort")
        .agg(
            customer_count.alias("customers"),
            ratio(F.sum("orders"), customer_count, 1).alias("mean_orders"),
            ratio(F.sum("revenue"), customer_count).alias("mean_revenue"),
            ratio(F.sum("margin"), customer_count).alias("mean_margin"),
            round_metric(F.sum("margin")).alias("total_margin"),
        )
        .withColumn("cohort", month_label("cohort"))
    )


@shared
def _active_months(star: Star) -> DataFrame:
    """Return each customer's ``cohort`` and set of ``months`` with a delivered order (bounded by the date range)."""
    return (
        sales.delivered_orders(star)
        .groupBy("cliente_id")
        .agg(
            month_start(F.min("fecha")).alias("cohort"),
            collect_set(month_start("fecha")).alias("months"),
        )
    )


def _is_active(month_col: str, month_offset: int) -> Column:
    return array_contains("months", add_months(month_col, month_offset))


def _retention_counts(ages: Sequence[int]) -> list[Column]:
    return [count_if(_is_active("cohort", age)).alias(f"m{age}") for age in ages]
