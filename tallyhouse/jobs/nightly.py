"""Nightly incremental update of the stored star schema, and restatement of the affected months."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    every,
    expr,
    isnull,
    when,
    zeroifnull,
)

from tallyhouse.functions.columns import alias_columns, first_match
from tallyhouse.functions.dates import month_label, month_start
from tallyhouse.functions.money import round_metric
from tallyhouse.jobs.changes import read_changes_after, get_model_state
from tallyhouse.jobs.feeds import (
    customer_feed_upsert,
    line_feed_upsert,
    order_feed_merge,
)
from tallyhouse.jobs.load import extend_calendar, star_full_load
from tallyhouse.jobs.sheet import TOTALS, merge_orders_incrementally
from tallyhouse.operators.bitmaps import ChangedKeys, PackedKeys
from tallyhouse.operators.patterns import union_by_name, with_match_flag
from tallyhouse.plans.sales import is_delivered
from tallyhouse.runtime import checkpoint, run_concurrently, target_folder
from tallyhouse.sources import schema
from tallyhouse.sources.schema import Period
from tallyhouse.sources.star import Source, Star
from tallyhouse.sources.tables import Partitioning, StoredTable

_SALE_COLUMNS = ("month", "pedido_id", "linea", "importe_neto AS net")


def nightly_star_update(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    period: Period = schema.CALENDAR_PERIOD,
) -> DataFrame:
    """Apply the three feeds to the model, validate its foreign keys and update the customer sheet.

    The model is stored under ``target``, and ``source`` provides the feed messages. If the model does not exist, it is
    first loaded from the source tables. Returns every customer with its stored order and line counts and its metrics.
    """
    source, target = Star.open(spark, source), target_folder(spark, target)
    _ensure_model_loaded(source, target, period)
    model = _apply_feeds(source, target, period)
    counts, sheet = run_concurrently(
        spark,
        lambda: _validate_and_count_rows(model),
        lambda: merge_orders_incrementally(model, target),
    )
    return (
        model.customers.select("cliente_id", "razon_social", "canal", "zona")
        .join(counts, "cliente_id", "left")
        .fillna(0, ["stored_orders", "stored_lines"])
        .join(sheet.select("cliente_id", *TOTALS), "cliente_id", "left")
    )


def monthly_sales_restatement(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    period: Period = schema.CALENDAR_PERIOD,
) -> DataFrame:
    """Apply the feeds, restate the months whose sales changed, and return a monthly revenue reconciliation.

    ``reported_sales`` holds the sales by month, and ``restated_sales`` holds the rows that the latest restatement
    added, removed or corrected. Unless the model was fully reloaded, only orders in the change log are compared. Only
    months with differences are rewritten. If nothing has changed, the latest reconciliation is returned.
    """
    source = Star.open(spark, source)
    target = target_folder(spark, target)
    base_model = _ensure_model_loaded(source, target, period)
    reported = StoredTable(spark, target, "reported_sales")
    if not reported.exists:
        reported.replace(
            _build_all_sales(base_model),
            partitioning=Partitioning("month"),
            **get_model_state(base_model),
        )

    model = _apply_feeds(source, target, period)
    reconciliation = StoredTable(spark, target, "sales_restatement")
    if reconciliation.exists and reported.notes == get_model_state(model):
        return reconciliation.read()

    previous_sales = reported.read()
    current_facts = [model.orders, model.lines]
    if reported.notes["load"] == get_model_state(model)["load"]:
        changed_ids = (
            read_changes_after(model, reported.notes["change"])
            .select("pedido_id")
            .distinct()
        )
        previous_sales, *current_facts = map(
            ChangedKeys(changed_ids, "pedido_id").matching,
            (previous_sales, *current_facts),
        )
    join_keys = ["month", "pedido_id", "linea"]
    change_type = first_match(
        {"added": isnull("net_before"), "removed": isnull("net_after")}, "corrected"
    )
    diff_df = (
        previous_sales.withColumnRenamed("net", "net_before")
        .join(
            _join_delivered_sales(*current_facts).withColumnRenamed("net", "net_after"),
            join_keys,
            "full",
        )
        .filter("NOT net_before <=> net_after")
        .withColumn("kind", change_type)
    )
    diff_df = StoredTable(spark, target, "restated_sales").replace(diff_df).read()
    reconciliation.replace(_reconcile_revenue(reported.read(), diff_df))

    # Overwrite the month partitions last, so a restart before this point recomputes the same differences.
    months = reported.partitions_of(diff_df)
    unchanged_df = ChangedKeys(
        diff_df.select(join_keys), "pedido_id", diff_df.count()
    ).others(reported.read(months))
    restated_df = diff_df.filter("kind <> 'removed'").selectExpr(
        *join_keys, "net_after AS net"
    )
    reported.rewrite(
        months, unchanged_df.unionByName(restated_df), **get_model_state(model)
    )
    return reconciliation.read()


def _ensure_model_loaded(source: Star, target: str, period: Period) -> Star:
    """Return the model under ``target``, running a full load from ``source`` if any table is missing."""
    if not all(
        StoredTable(source.spark, target, spec.name).exists for spec in schema.TABLES
    ):
        star_full_load(source.spark, source, target=target, period=period)
    return Star.stored(source.spark, target)


def _apply_feeds(feeds: Star, target: str, period: Period) -> Star:
    """Apply the feeds, parent tables first. Each feed sees the preceding writes, which prevents orphan rows."""
    spark = feeds.spark

    def read_model() -> Star:
        return Star.stored(spark, target).with_feeds(feeds)

    extend_calendar(spark, target, period)
    customer_feed_upsert(spark, read_model(), target=target)
    order_feed_merge(
        spark, read_model(), target=target, period=period, with_lines=False
    )
    line_feed_upsert(spark, read_model(), target=target, announced_orders=False)
    return read_model()


def _validate_and_count_rows(model: Star) -> DataFrame:
    """Return ``stored_orders`` and ``stored_lines`` per customer, checking referential integrity in the same pass."""
    lines = with_match_flag(model.lines, model.products, "producto_id", "known")
    lines = lines.groupBy("pedido_id").agg(
        count("*").alias("lines"), every("known").alias("known_products")
    )
    orders = with_match_flag(model.orders, model.sellers, "vendedor_id", "known_seller")
    orders = with_match_flag(
        orders, model.table(schema.CALENDAR_TABLE), "fecha", "known_day"
    )
    is_valid = expr(
        "(known_seller AND known_day) IS TRUE AND known_products IS NOT FALSE"
    )
    counts = (
        orders.join(lines, "pedido_id", "full")
        .groupBy("cliente_id")
        .agg(
            count("*").alias("stored_orders"),
            F.sum("lines").alias("stored_lines"),
            every(is_valid).alias("whole"),
        )
    )
    counts = checkpoint(with_match_flag(counts, model.customers, "cliente_id", "known"))
    if not counts.filter("NOT (whole AND known)").isEmpty():
        raise RuntimeError(
            "The stored model has orders or lines without a parent; check_fk counts them."
        )
    return counts.drop("whole", "known")


def _join_delivered_sales(orders: DataFrame, lines: DataFrame) -> DataFrame:
    return lines.join(_delivery_months(orders), "pedido_id").selectExpr(*_SALE_COLUMNS)


def _build_all_sales(model: Star) -> DataFrame:
    """Build all sales for a write partitioned by month. Lines are not shuffled if the order bitmap is broadcast."""
    order_bitmap = PackedKeys(_delivery_months(model.orders), "pedido_id")
    sales_df = order_bitmap.join(model.lines).selectExpr(*_SALE_COLUMNS)
    # A shuffle join spreads every month across all tasks, so rebalance to avoid writing many small files.
    return (
        sales_df if order_bitmap.is_broadcast else sales_df.hint("rebalance", "month")
    )


def _delivery_months(orders: DataFrame) -> DataFrame:
    return orders.filter(is_delivered()).select(
        "pedido_id", month_start("fecha").alias("month")
    )


def _reconcile_revenue(reported_df: DataFrame, diff_df: DataFrame) -> DataFrame:
    delta = zeroifnull("net_after") - zeroifnull("net_before")
    metrics = {}
    for kind, sign in (("added", 1), ("removed", -1), ("corrected", 1)):
        metrics[f"{kind}_lines"] = count_if(col("kind") == kind)
        metrics[f"{kind}_revenue"] = round_metric(
            F.sum(when(col("kind") == kind, sign * delta).otherwise(0)), 2
        )
    totals = reported_df.groupBy("month").agg(
        round_metric(F.sum("net"), 2).alias("reported")
    )
    revenue_before = zeroifnull(F.sum("reported"))
    return (
        union_by_name([totals, diff_df])
        .groupBy(month_label("month").alias("anio_mes"))
        .agg(
            round_metric(revenue_before, 2).alias("revenue_before"),
            *alias_columns(metrics),
            round_metric(revenue_before + F.sum(delta), 2).alias("revenue_after"),
        )
    )
