"""Customer segmentation by recency, frequency and monetary (RFM) quintiles, using margin as the monetary value."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    desc,
    expr,
    lit,
    struct,
    when,
)

from tallyhouse.functions.columns import first_match, lookup, sums
from tallyhouse.functions.money import percent, ratio, round_metric, sum_cents
from tallyhouse.operators.ranking import with_ntiles
from tallyhouse.plans import sales
from tallyhouse.runtime import checkpoint, run_concurrently
from tallyhouse.sources.star import Source, Star, shared

# RFM segment labels.
CHAMPIONS = "Campeones"
LOYAL = "Leales"
PROMISING = "Nuevos / Prometedores"
VALUABLE_AT_RISK = "En riesgo (alto valor)"
AT_RISK = "En riesgo"
DORMANT = "Dormidos"
OCCASIONAL = "Ocasionales"

# The first matching rule determines the segment; unmatched customers default to OCCASIONAL.
SEGMENT_RULES = {
    CHAMPIONS: "least(r, f, m) >= 4",
    LOYAL: "least(r, f, m) >= 3",
    PROMISING: "r >= 4 AND f <= 2",
    VALUABLE_AT_RISK: "r <= 2 AND least(f, m) >= 4",
    AT_RISK: "r <= 2 AND f >= 3",
    DORMANT: "r <= 2",
}

# Recommended sales action for each segment.
SEGMENT_ACTIONS = {
    CHAMPIONS: "Sostener: atención preferencial, primero en stock escaso",
    LOYAL: "Crecer: cross-sell de categorías que no compra",
    PROMISING: "Consolidar: seguimiento en los primeros 90 días",
    VALUABLE_AT_RISK: "URGENTE: llamada del jefe de ventas esta semana",
    AT_RISK: "Recuperar: promo puntual y visita del vendedor",
    DORMANT: "Reactivar o depurar de la cartera",
    OCCASIONAL: "Mantener con esfuerzo bajo",
}

_TOP_SCORE = 5


def is_at_risk() -> Column:
    """Check whether ``segment`` is one of the two at-risk segments (frequent buyers who have lapsed)."""
    return col("segment").isin(VALUABLE_AT_RISK, AT_RISK)


def with_rfm_segments(customers: DataFrame) -> DataFrame:
    """Add the ``r``, ``f`` and ``m`` scores and ``segment``, based on ``last_purchase``, ``orders`` and ``margin``.

    Recency and frequency have low cardinality, so tie-breaking determines many quintile assignments. Each score
    breaks ties using the previous score's sort order; recency breaks ties by customer id.
    """
    scored = with_ntiles(
        customers,
        "cliente_id",
        _TOP_SCORE,
        r=["last_purchase"],
        f=["orders", "last_purchase"],
        m=["margin", "orders", "last_purchase"],
    )
    rules = {segment: expr(rule) for segment, rule in SEGMENT_RULES.items()}
    return scored.withColumn("segment", first_match(rules, OCCASIONAL))


def rfm_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Return RFM scores and segments for all customers with sales, and register the ``rfm_scores`` temp view."""
    scores = _customer_segments(Star.open(spark, source)).select(
        "cliente_id",
        "razon_social",
        "canal",
        "localidad",
        col("idle_days").alias("recency_days"),
        col("orders").alias("frequency"),
        round_metric("revenue", 2).alias("revenue"),
        round_metric("margin", 2).alias("monetary"),
        "last_purchase",
        "r",
        "f",
        "m",
        expr("100 * r + 10 * f + m").alias("rfm_code"),
        "segment",
    )
    scores.createOrReplaceTempView("rfm_scores")
    return scores


def rfm_segment_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize customer count and margin per segment, with the recommended sales action."""
    global_window = Window.partitionBy()
    return (
        _customer_segments(Star.open(spark, source))
        .groupBy("segment")
        .agg(count("*").alias("customers"), *sums("idle_days", "orders", "margin"))
        .select(
            "segment",
            "customers",
            percent("customers", F.sum("customers").over(global_window)).alias(
                "customers_pct"
            ),
            ratio("idle_days", "customers").alias("mean_recency_days"),
            ratio("orders", "customers", 1).alias("mean_orders"),
            round_metric("margin").alias("margin"),
            percent("margin", F.sum("margin").over(global_window)).alias(
                "margin_share_pct"
            ),
            lookup("segment", SEGMENT_ACTIONS).alias("action"),
        )
    )


def rfm_at_risk_top(
    spark: SparkSession,
    source: Source,
    *,
    top: int = 20,
    months: int = sales.HISTORY_MONTHS,
) -> DataFrame:
    """Return the top at-risk customers by margin as a call list for the sales manager."""
    return (
        _customer_segments(Star.open(spark, source))
        .filter(is_at_risk())
        .orderBy(desc("margin"), "cliente_id")
        .limit(top)
        .select(
            "cliente_id",
            "razon_social",
            "canal",
            "localidad",
            col("idle_days").alias("recency_days"),
            col("orders").alias("frequency"),
            round_metric("margin").alias("margin"),
            ratio("margin", months).alias("monthly_margin"),
            "last_purchase",
        )
    )


def rfm_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Count customers in a 5x5 matrix of recency and frequency scores."""
    frequency_counts = [
        count_if(col("f") == score).alias(f"f{score}")
        for score in range(1, _TOP_SCORE + 1)
    ]
    return (
        _customer_segments(Star.open(spark, source))
        .groupBy("r")
        .agg(*frequency_counts, count("*").alias("total"))
    )


def rfm_by_channel(spark: SparkSession, source: Source) -> DataFrame:
    """Count champion, at-risk and dormant customers per shop type."""
    segment = col("segment")
    customer_count = count("*")
    at_risk_count = count_if(is_at_risk())
    return (
        _customer_segments(Star.open(spark, source))
        .groupBy("canal")
        .agg(
            customer_count.alias("customers"),
            count_if(segment == CHAMPIONS).alias("champions"),
            at_risk_count.alias("at_risk"),
            count_if(segment == DORMANT).alias("dormant"),
            ratio(F.sum("margin"), customer_count).alias("mean_margin"),
            percent(at_risk_count, customer_count).alias("at_risk_pct"),
        )
    )


def rfm_segment_migration(
    spark: SparkSession, source: Source, *, days: int = 90
) -> DataFrame:
    """Summarize customer count and margin per segment transition over the last ``days`` days.

    Previous segments are recomputed from the orders up to the earlier date. Both snapshots come from a single pass
    over the fact tables. Customers with no sales as of that date get ``sin base`` as their previous segment.
    """
    star = Star.open(spark, source)

    def aggregate_rfm_metrics(condition: Column) -> Column:
        return struct(
            F.max(when(condition, col("fecha"))).alias("last_purchase"),
            count_if(condition).alias("orders"),
            sum_cents(when(condition, col("margin_cents"))).alias("margin"),
        )

    customers = checkpoint(
        sales.order_sales(star)
        .withColumn("is_old", datediff(sales.cutoff(star), "fecha") >= days)
        .groupBy("cliente_id")
        .agg(
            aggregate_rfm_metrics(lit(True)).alias("now"),
            aggregate_rfm_metrics(col("is_old")).alias("before"),
        )
        .join(star.customers.select("cliente_id"), "cliente_id")
    )
    current_segments, previous_segments = run_concurrently(
        spark,
        lambda: with_rfm_segments(customers.select("cliente_id", "now.*")),
        lambda: with_rfm_segments(
            customers.select("cliente_id", "before.*").filter("orders > 0")
        ),
    )
    return (
        current_segments.join(
            previous_segments.select(
                "cliente_id", col("segment").alias("segment_before")
            ),
            "cliente_id",
            "left",
        )
        .fillna({"segment_before": "sin base"})
        .groupBy("segment_before", col("segment").alias("segment_now"))
        .agg(
            count("*").alias("customers"),
            round_metric(F.sum("margin"), 2).alias("margin"),
        )
    )


@shared
def _customer_segments(star: Star) -> DataFrame:
    attributes = ("cliente_id", "razon_social", "canal", "localidad")
    metrics = ("last_purchase", "idle_days", "orders", "revenue", "margin")
    return with_rfm_segments(sales.customer_sales(star).select(*attributes, *metrics))
