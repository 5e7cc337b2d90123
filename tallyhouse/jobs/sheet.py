"""Full refresh, incremental update and queries for the customer sheet (the stored customer 360 table)."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    desc,
    expr,
    isnull,
    lit,
    max_by,
    struct,
)

from tallyhouse.functions.columns import first_match
from tallyhouse.functions.dates import month_start
from tallyhouse.functions.money import round_metric
from tallyhouse.jobs.changes import read_changes_after, last_change
from tallyhouse.operators.bitmaps import PackedKeys
from tallyhouse.plans import sales
from tallyhouse.plans.customers import (
    customer_360,
    lifetime_metrics,
    build_customer_sheet,
)
from tallyhouse.runtime import (
    broadcast_if_small,
    checkpoint,
    small_splits,
    target_folder,
)
from tallyhouse.sources.schema import LINES, ORDERS, OUTCOME, SHEET_TABLE
from tallyhouse.sources.star import Source, Star
from tallyhouse.sources.tables import StoredTable

# Metric columns that jobs return after updating the sheet.
TOTALS = (
    "first_purchase",
    "last_purchase",
    "idle_days",
    "orders",
    "products",
    "units",
    "revenue",
    "margin",
)


def refresh_customer_360(
    spark: SparkSession, source: Source, *, target: str | None = None
) -> DataFrame:
    """Rebuild the stored sheet from each customer's full history, and return it.

    Stored rows also include ``refreshed_at``. Readers see the old sheet until the new one is complete. The order and
    change log watermarks are saved with the sheet, so that ``customer_360_incremental`` can resume from them.
    """
    star = Star.open(spark, source)
    sheet = StoredTable(spark, target_folder(spark, target), SHEET_TABLE)
    watermarks = {
        "through_change": last_change(star),
        "through_order": _get_max_order_id(star),
    }
    return _overwrite_sheet(
        sheet, customer_360(spark, star).select("*", _refreshed_at()), **watermarks
    ).drop("refreshed_at")


def stored_sheet(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Read the sheet stored under ``target``, building it from ``source`` only if it does not exist."""
    target = target_folder(spark, target)
    sheet = StoredTable(spark, target, SHEET_TABLE)
    return (
        sheet.read()
        if sheet.exists
        else refresh_customer_360(spark, source, target=target)
    )


def customer_360_top(
    spark: SparkSession, source: Source, *, target: str | None = None, top: int = 15
) -> DataFrame:
    """Return the top customers by margin from the stored sheet."""
    return (
        stored_sheet(spark, source, target)
        .orderBy(desc("margin"), "cliente_id")
        .limit(top)
        .select(
            "cliente_id",
            "razon_social",
            "canal",
            "localidad",
            "orders",
            "days_between_orders",
            "idle_days",
            "categories_unbought",
            round_metric("revenue").alias("revenue"),
            "margin_pct",
        )
    )


def customer_totals(
    spark: SparkSession, source: Source, *, target: str | None = None
) -> DataFrame:
    """Reconcile the stored sheet against recomputed revenue and order counts to detect stale rows."""
    star = Star.open(spark, source)
    recomputed_df = sales.customer_sales(star).select(
        "cliente_id", round_metric("revenue", 2).alias("revenue"), "orders"
    )
    sheet_df = stored_sheet(spark, star, target)
    stored_df = sheet_df.selectExpr(
        "cliente_id", "revenue AS stored_revenue", "orders AS stored_orders"
    )
    totals_match = expr("(revenue = stored_revenue AND orders = stored_orders) IS TRUE")
    return recomputed_df.join(stored_df, "cliente_id", "full").withColumn(
        "agrees", totals_match
    )


def customer_360_incremental(
    spark: SparkSession, source: Source, *, target: str | None = None
) -> DataFrame:
    """Merge new orders and all feed changes into the stored sheet. Return its totals and ``outcome``.

    If the sheet does not exist, it is first built from the orders entered before the latest month's first order, so
    that the outcomes reflect that month's changes.
    """
    star = Star.open(spark, source)
    target = target_folder(spark, target)
    if not StoredTable(spark, target, SHEET_TABLE).exists:
        months = star.orders.groupBy(month_start("fecha").alias("month")).agg(
            F.min("pedido_id").alias("first")
        )
        first_order_id = months.agg(max_by("first", "month")).first()[0]
        merge_orders_incrementally(
            star,
            target,
            through_order=None if first_order_id is None else first_order_id - 1,
        )
    return merge_orders_incrementally(star, target).select(
        "cliente_id", *TOTALS, OUTCOME
    )


def merge_orders_incrementally(
    star: Star, target: str, *, through_order: int | None = None
) -> DataFrame:
    """Update the stored sheet up to order ID ``through_order`` (default: the latest) and return it with ``outcome``.

    Order IDs increase monotonically and the feeds log their changes, so two watermarks track progress. They are
    committed together with the rows, which makes reruns and retries of a batch idempotent. Customers with a new
    order or a logged change are fully recomputed, because distinct counts are not additive; all other customers
    keep their metrics. Changes made outside the feeds require a full refresh.
    """
    sheet = StoredTable(star.spark, target, SHEET_TABLE)
    through_change = last_change(star)
    order_watermark = sheet.notes.get("through_order")
    change_watermark = sheet.notes.get("through_change", 0)
    requested_id = _get_max_order_id(star) if through_order is None else through_order
    through_order = max(
        (
            order_id
            for order_id in (requested_id, order_watermark)
            if order_id is not None
        ),
        default=None,
    )
    if sheet.exists and (through_order, through_change) == (
        order_watermark,
        change_watermark,
    ):
        sheet_df = sheet.read()
        return (
            sheet_df
            if OUTCOME in sheet_df.columns
            else sheet_df.withColumn(OUTCOME, lit("kept"))
        )

    is_in_range = col("pedido_id") <= through_order
    snapshot = star.with_tables(
        {
            spec.name: star.table(spec.name).filter(is_in_range)
            for spec in (ORDERS, LINES)
        }
    )
    if order_watermark is None:
        metrics_df = lifetime_metrics(snapshot).withColumn(OUTCOME, lit("inserted"))
    else:
        recent_buyers = (
            sales.delivered_orders(snapshot)
            .filter(col("pedido_id") > order_watermark)
            .select("cliente_id")
        )
        affected_customers = recent_buyers.union(
            read_changes_after(star, change_watermark).select("cliente_id")
        ).distinct()
        metrics_df = _recompute_customers(
            sheet.read(), snapshot, broadcast_if_small(affected_customers)
        )
    sheet_df = build_customer_sheet(snapshot, metrics_df, _refreshed_at(), OUTCOME)
    return _overwrite_sheet(
        sheet, sheet_df, through_order=through_order, through_change=through_change
    )


def _overwrite_sheet(sheet: StoredTable, df: DataFrame, **notes) -> DataFrame:
    """Write and return the sheet. Uses small splits, as Spark sorts all of a task's lines to collect order products."""
    with small_splits(df.sparkSession):
        return sheet.replace(df, **notes).read()


def _recompute_customers(
    sheet_df: DataFrame, star: Star, customers: DataFrame
) -> DataFrame:
    """Return the sheet's metrics with ``customers`` recomputed. For a small set, only their lines are shuffled."""
    orders = checkpoint(
        star.orders.filter(sales.is_delivered()).join(
            customers, "cliente_id", "left_semi"
        )
    )
    order_bitmap = PackedKeys(orders.select("pedido_id"), "pedido_id")
    lines = order_bitmap.join(star.lines) if order_bitmap.is_broadcast else star.lines
    recomputed_df = lifetime_metrics(
        star.with_tables({ORDERS.name: orders, LINES.name: lines})
    )

    metrics = struct(*recomputed_df.columns)
    previous_df = sheet_df.select(recomputed_df.columns)
    outcome = first_match(
        {"inserted": isnull("earlier"), "kept": col("earlier") == metrics}, "updated"
    )
    joined_df = recomputed_df.join(
        previous_df.select("cliente_id", metrics.alias("earlier")), "cliente_id", "left"
    )
    unchanged_df = previous_df.join(customers, "cliente_id", "left_anti").withColumn(
        OUTCOME, lit("kept")
    )
    return unchanged_df.unionByName(
        joined_df.withColumn(OUTCOME, outcome).drop("earlier")
    )


def _get_max_order_id(star: Star) -> int | None:
    return star.orders.agg(F.max("pedido_id")).first()[0]


def _refreshed_at() -> Column:
    return current_timestamp().alias("refreshed_at")
