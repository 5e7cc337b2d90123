"""Streaming sales metrics computed from orders and order lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, datediff, lit

from tallyhouse.functions.columns import sums
from tallyhouse.functions.money import round_metric, sum_cents
from tallyhouse.operators.patterns import merge_spans, with_match_flag
from tallyhouse.plans import sales
from tallyhouse.runtime import checkpoint, target_folder
from tallyhouse.sources.schema import LINES, ORDERS
from tallyhouse.sources.star import Star
from tallyhouse.streaming.runner import MicroBatch, run_stream_to_table, read_stream


def stream_daily_sales(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally aggregate daily sales per order channel as order lines arrive.

    Sums are additive across batches. To count an order once even if its lines span batches, each batch's order
    totals are first appended to a ledger table, flagged with whether the order was seen before. Order IDs increase
    with insertion order, so filtering on the batch's ID range skips most files of the orders table.
    """
    table_name = "daily_sales"
    ledger_table = "daily_sales_orders"
    key = ["fecha", "canal_venta"]

    def upsert_daily_sales(lines: DataFrame, batch: MicroBatch) -> None:
        in_id_range = col("pedido_id").between(
            *lines.agg(F.min("pedido_id"), F.max("pedido_id")).first()
        )
        static_star = Star.open(batch.spark, source)
        batch_star = static_star.with_tables(
            {LINES.name: lines, ORDERS.name: static_star.orders.filter(in_id_range)}
        )
        orders = sales.tickets(batch_star).select(
            "pedido_id", *key, "lines", "units", "net_cents", "margin_cents"
        )
        if (
            existing_orders := batch.stored(ledger_table, lines.select("pedido_id"))
        ) is None:
            orders = orders.withColumn("seen_before", lit(False))
        else:
            orders = with_match_flag(
                orders,
                existing_orders.filter("NOT seen_before"),
                "pedido_id",
                "seen_before",
            )
        daily_totals = (
            batch.store_and_read(ledger_table, orders, ranged_by="pedido_id")
            .groupBy(*key)
            .agg(
                F.sum("lines").alias("line_count"),
                count_if(~col("seen_before")).alias("orders"),
                *sums("units"),
                round_metric(sum_cents("net_cents"), 2).alias("revenue"),
                round_metric(sum_cents("margin_cents"), 2).alias("margin"),
            )
        )
        if (
            existing_totals := batch.stored(table_name, daily_totals.select(key))
        ) is not None:
            amount_sums = (
                round_metric(F.sum(column), 2).alias(column)
                for column in ("revenue", "margin")
            )
            daily_totals = (
                daily_totals.unionByName(existing_totals)
                .groupBy(*key)
                .agg(*sums("line_count", "orders", "units"), *amount_sums)
            )
        batch.store(table_name, daily_totals, key)

    lines = read_stream(spark, source, LINES.name, files_per_batch)
    return run_stream_to_table(
        lines, target_folder(spark, target), table_name, on_batch=upsert_daily_sales
    )


def stream_customer_spells(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    files_per_batch: int | None = None,
    max_gap_days: int = sales.DORMANT_DAYS,
) -> DataFrame:
    """Sessionize each customer's delivered orders into activity spans to track dormancy and reactivation.

    The stored spans are the only state. Each batch's order dates are merged into their customers' existing spans,
    so a late order may bridge two spans. The ``ended`` flag depends on the latest order date across all customers
    and is computed at read time.
    """
    table_name = "customer_spells"
    key = ["cliente_id"]

    def upsert_activity_spans(orders: DataFrame, batch: MicroBatch) -> None:
        daily_counts = orders.groupBy("cliente_id", "fecha").count()
        spans = daily_counts.selectExpr(
            "cliente_id", "fecha AS first_day", "fecha AS last_day", "count AS orders"
        )
        spans = checkpoint(spans)
        if (existing_spans := batch.stored(table_name, spans.select(key))) is not None:
            spans = spans.unionByName(existing_spans)
        batch.store(
            table_name,
            merge_spans(spans, key, max_gap_days, summed=["orders"]),
            key,
            "cliente_id",
        )

    orders = read_stream(spark, source, ORDERS.name, files_per_batch)
    delivered_orders = orders.filter(sales.is_delivered()).select("cliente_id", "fecha")
    activity_spans = run_stream_to_table(
        delivered_orders,
        target_folder(spark, target),
        table_name,
        on_batch=upsert_activity_spans,
    )
    return activity_spans.withColumn(
        "ended",
        datediff(activity_spans.agg(F.max("last_day")).scalar(), "last_day")
        > max_gap_days,
    )
