"""Semantic layer for dashboards, which keeps business rules out of the BI tool."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull

from tallyhouse.functions.columns import to_exact_decimal
from tallyhouse.functions.money import ratio, round_metric
from tallyhouse.jobs.sheet import refresh_customer_360, stored_sheet
from tallyhouse.operators.alerting import alert_rule, evaluate_alert_rules
from tallyhouse.plans.alerts import MAX_DISCOUNT
from tallyhouse.plans.kpis import kpi_monthly_view, sales_cube
from tallyhouse.plans.sales import DORMANT_DAYS, HISTORY_MONTHS
from tallyhouse.runtime import run_concurrently, target_folder
from tallyhouse.sources.schema import SHEET_TABLE
from tallyhouse.sources.star import Source, Star
from tallyhouse.sources.tables import StoredTable


def alerts_view(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    dormant_days: int = DORMANT_DAYS,
    max_days_between_orders: float = 45.0,
    min_orders: int = 3,
    max_discount: float = MAX_DISCOUNT,
    months: int = HISTORY_MONTHS,
) -> DataFrame:
    """Evaluate four alert rules on the stored customer sheet and return the alerts with their severity and action.

    Also registers the result as the temporary view ``alerts_view``.
    """
    margin = col("margin")
    discount = col("mean_discount")
    shop_type = col("canal")
    alerts = evaluate_alert_rules(
        stored_sheet(spark, source, target),
        alert_rule(
            "Cliente dormido",
            condition=(margin > 0) & (col("idle_days") > dormant_days),
            at_stake=margin,
            severity="alta",
            action="Contactar esta semana",
            context=shop_type,
        ),
        alert_rule(
            "Baja frecuencia de compra",
            condition=(col("orders") >= min_orders)
            & (col("days_between_orders") > to_exact_decimal(max_days_between_orders)),
            at_stake=margin,
            severity="media",
            action="Revisar cobertura del vendedor",
            context=shop_type,
        ),
        alert_rule(
            "Descuento por encima de política",
            condition=discount > to_exact_decimal(max_discount),
            at_stake=col("revenue") * discount,
            severity="media",
            action="Revisar condición comercial",
            context=shop_type,
        ),
        alert_rule(
            "Cliente sin zona asignada",
            condition=isnull("zona"),
            at_stake=0,
            severity="baja",
            action="Completar ficha en el ERP",
            context=col("localidad"),
        ),
    ).select(
        "cliente_id",
        "alert_type",
        "severity",
        col("razon_social").alias("entity"),
        "context",
        "action",
        ratio("at_stake", months).alias("monthly_impact"),
    )
    alerts.createOrReplaceTempView("alerts_view")
    return alerts


def alerts_summary(
    spark: SparkSession, source: Source, *, target: str | None = None
) -> DataFrame:
    """Return the case count and monthly impact per alert type for the stored customer sheet."""
    return (
        alerts_view(spark, source, target=target)
        .groupBy("alert_type", "severity")
        .agg(
            count("*").alias("cases"),
            round_metric(F.sum("monthly_impact")).alias("monthly_impact"),
        )
    )


def semantic_layer_publish(
    spark: SparkSession, source: Source, *, target: str | None = None
) -> DataFrame:
    """Refresh the customer sheet, publish the dashboard views, and return the alert summary.

    The views are ``kpi_monthly_view``, ``mv_ficha_cliente`` and ``alerts_view``. They are session-scoped;
    ``warehouse_publish`` exposes the same layer to other applications.
    """
    star, target = Star.open(spark, source), target_folder(spark, target)
    run_concurrently(
        spark,
        lambda: refresh_customer_360(
            spark, star, target=target
        ).createOrReplaceTempView(SHEET_TABLE),
        lambda: kpi_monthly_view(spark, star),
    )
    return alerts_summary(spark, star, target=target)


def sales_rollup(
    spark: SparkSession, source: Source, *, target: str | None = None
) -> DataFrame:
    """Store KPIs for every combination of month, category and customer zone, with all subtotals."""
    return (
        StoredTable(spark, target_folder(spark, target), "sales_rollup")
        .replace(sales_cube(spark, source))
        .read()
    )
