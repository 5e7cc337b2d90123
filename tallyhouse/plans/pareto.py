"""Margin and revenue concentration reports: ABC classification and Pareto thresholds."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    when,
    zeroifnull,
)

from tallyhouse.functions.columns import first_match, sums
from tallyhouse.functions.money import percent, ratio, round_metric, share_excess
from tallyhouse.operators.ranking import rank_rows
from tallyhouse.plans import sales
from tallyhouse.runtime import broadcast_if_small, run_concurrently
from tallyhouse.sources.schema import LINES
from tallyhouse.sources.star import Source, Star, shared

# Upper bounds of classes A and B, as cumulative percentages.
ClassLimits = tuple[int, int]
ABC_LIMITS: ClassLimits = (80, 95)


def abc_customers(
    spark: SparkSession, source: Source, *, limits: ClassLimits = ABC_LIMITS
) -> DataFrame:
    """Rank all customers with sales by margin and assign ABC classes by cumulative margin share."""
    return _customer_pareto_curve(Star.open(spark, source)).select(
        "cliente_id",
        "place",
        "razon_social",
        "canal",
        "localidad",
        round_metric("revenue").alias("revenue"),
        round_metric("margin").alias("margin"),
        percent("running_margin", "total_margin").alias("cum_margin_pct"),
        percent("place", "total_rows").alias("cum_customers_pct"),
        _abc_class("margin", limits),
    )


def abc_customers_summary(
    spark: SparkSession, source: Source, *, limits: ClassLimits = ABC_LIMITS
) -> DataFrame:
    """Summarize customer count and margin share per ABC class."""
    return (
        _customer_pareto_curve(Star.open(spark, source))
        .groupBy("total_rows", "total_margin", _abc_class("margin", limits))
        .agg(count("*").alias("customers"), *sums("revenue", "margin"))
        .select(
            "abc_class",
            "customers",
            percent("customers", "total_rows").alias("customers_pct"),
            round_metric("revenue").alias("revenue"),
            round_metric("margin").alias("margin"),
            percent("margin", "total_margin").alias("margin_share_pct"),
            ratio("margin", "customers").alias("mean_margin"),
        )
    )


def abc_products_summary(
    spark: SparkSession, source: Source, *, limits: ClassLimits = ABC_LIMITS
) -> DataFrame:
    """Summarize product count and revenue share per ABC class to measure the catalogue's long tail."""
    return (
        _product_pareto_curve(Star.open(spark, source))
        .groupBy("total_rows", "total_revenue", _abc_class("revenue", limits))
        .agg(count("*").alias("products"), *sums("revenue", "units"))
        .select(
            "abc_class",
            "products",
            percent("products", "total_rows").alias("products_pct"),
            round_metric("revenue").alias("revenue"),
            percent("revenue", "total_revenue").alias("revenue_share_pct"),
            "units",
        )
    )


def pareto_thresholds(
    spark: SparkSession, source: Source, *, targets: Sequence[int] = (50, 80, 90, 95)
) -> DataFrame:
    """Count the top customers needed to reach each target margin share, including the one that crosses it."""
    customers_needed = F.min("place")
    return (
        _customer_pareto_curve(Star.open(spark, source))
        .withColumn("target_pct", explode(lit(list(targets))))
        .filter(share_excess("running_margin", "total_margin", "target_pct") >= 0)
        .groupBy("target_pct")
        .agg(
            customers_needed.alias("customers_needed"),
            percent(customers_needed, F.min("total_rows")).alias("customers_pct"),
        )
    )


def delisting_candidates(
    spark: SparkSession, source: Source, *, limits: ClassLimits = ABC_LIMITS
) -> DataFrame:
    """List class C and unsold products for catalogue review, with the number of class A customers who bought each."""
    star = Star.open(spark, source)
    abc_class = col("abc_class")
    products, customers = run_concurrently(
        spark, lambda: _product_pareto_curve(star), lambda: _customer_pareto_curve(star)
    )
    products = products.select("producto_id", "revenue", _abc_class("revenue", limits))
    catalogue = sales.catalogue(star).join(products, "producto_id", "left")
    candidates = catalogue.filter((abc_class == "C") | abc_class.isNull())

    # Class C products account for few order lines, so filter to them before joining to customers.
    class_c_ids = broadcast_if_small(
        products.filter(abc_class == "C").select("producto_id")
    )
    class_c_star = star.with_tables(
        {LINES.name: star.lines.join(class_c_ids, "producto_id", "left_semi")}
    )
    buyer_stats = (
        sales.billable_lines(class_c_star)
        .groupBy("cliente_id", "producto_id")
        .agg(F.max("fecha").alias("last_sale"))
        .join(
            customers.select("cliente_id", _abc_class("margin", limits)), "cliente_id"
        )
        .groupBy("producto_id")
        .agg(
            count("*").alias("customers"),
            count_if(abc_class == "A").alias("class_a_customers"),
            F.max("last_sale").alias("last_sale"),
        )
    )
    return candidates.join(buyer_stats, "producto_id", "left").select(
        "producto_id",
        "producto",
        "categoria",
        when(abc_class.isNull(), "unsold").otherwise("class C").alias("reason"),
        round_metric(zeroifnull("revenue"), 2).alias("revenue"),
        zeroifnull("customers").alias("customers"),
        zeroifnull("class_a_customers").alias("class_a_customers"),
        "last_sale",
    )


@shared
def _customer_pareto_curve(star: Star) -> DataFrame:
    columns = ("cliente_id", "razon_social", "canal", "localidad", "revenue", "margin")
    return rank_rows(
        sales.customer_sales(star).select(*columns),
        [desc("margin"), "cliente_id"],
        running=["margin"],
    )


def _product_pareto_curve(star: Star) -> DataFrame:
    products = sales.product_sales(star).select("producto_id", "revenue", "units")
    return rank_rows(products, [desc("revenue"), "producto_id"], running=["revenue"])


def _abc_class(measure: str, limits: ClassLimits) -> Column:
    """Derive ``abc_class`` from the cumulative share. A row that crosses a limit is assigned to the next class."""
    class_conditions = {
        label: share_excess(f"running_{measure}", f"total_{measure}", limit) <= 0
        for label, limit in zip("AB", limits, strict=True)
    }
    return first_match(class_conditions, "C").alias("abc_class")
