"""Streaming views of the order system's CDC messages, which can be late, duplicated and out of order.

State is keyed by message or reduced by commutative aggregates, so results do not depend on arrival order. Messages
for a hot order are partially aggregated within each task before the shuffle.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    max_by,
    pmod,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
    zeroifnull,
)

from tallyhouse.functions.columns import first_match
from tallyhouse.functions.text import normalize_code
from tallyhouse.operators.amounts import exact_amount
from tallyhouse.operators.constraints import fill_defaults
from tallyhouse.operators.patterns import latest_per_key, union_by_name
from tallyhouse.operators.skew import lookup_join
from tallyhouse.plans.quality import loss_cause
from tallyhouse.plans.sales import catalogue
from tallyhouse.runtime import checkpoint_to_parquet, target_folder
from tallyhouse.sources.schema import (
    LINE_FEED,
    LINES,
    MESSAGE_ORDER,
    ORDER_FEED,
    ORDER_STATES,
)
from tallyhouse.sources.star import Star
from tallyhouse.streaming.runner import MicroBatch, run_stream_to_table, read_stream

_DELETED_COLUMN = "borrado"
_SECONDS_PER_HOUR = 3600

# Messages are not validated, so their amounts may be far larger than those of a stored line.
_RAW_AMOUNT_TYPE = "decimal(24,2)"


def stream_order_state(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain each order's current state with its last-changed, first-seen and first-delivered timestamps."""
    event_time = col("registrado_en")
    order_states = (
        read_stream(spark, source, ORDER_FEED.name, files_per_batch)
        .select(*MESSAGE_ORDER, "pedido_id", _parse_order_state())
        .dropna(subset=["pedido_id", "state"])
        .transform(_deduplicate_messages)
        .groupBy("pedido_id")
        .agg(
            max_by("state", struct(*MESSAGE_ORDER)).alias("state"),
            F.max(event_time).alias("changed_at"),
            F.min(event_time).alias("first_seen_at"),
            F.min(when(col("state") == "entregado", event_time)).alias(
                "first_delivered_at"
            ),
            count("*").alias("messages"),
        )
    )
    return run_stream_to_table(
        order_states,
        target_folder(spark, target),
        "order_state",
        key=["pedido_id"],
        ranged_by="pedido_id",
    )


def stream_status_mix(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain counts of delivered, cancelled, pending, deleted and unusable order messages per UTC hour."""
    state = col("state")
    epoch_seconds = unix_seconds("registrado_en")
    # date_trunc would truncate to the hour in the session time zone rather than UTC.
    hour_start = timestamp_seconds(
        epoch_seconds - pmod(epoch_seconds, _SECONDS_PER_HOUR)
    )
    hourly_counts = (
        read_stream(spark, source, ORDER_FEED.name, files_per_batch)
        .select("mensaje_id", hour_start.alias("hour_start"), _parse_order_state())
        .transform(_deduplicate_messages)
        .groupBy("hour_start")
        .agg(
            count("*").alias("messages"),
            count_if(state == "entregado").alias("delivered"),
            count_if(state == "cancelado").alias("cancelled"),
            count_if(state == "pendiente").alias("pending"),
            count_if(state == _DELETED_COLUMN).alias("deleted"),
            count_if(state.isNull()).alias("unusable"),
        )
    )
    return run_stream_to_table(
        hourly_counts, target_folder(spark, target), "status_mix", key=["hour_start"]
    )


def stream_line_alerts(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Emit one alert per line message with a zero price or negative margin, before it reaches a report."""
    table_name = "line_alerts"
    columns = ["mensaje_id", "registrado_en", "pedido_id", "linea", "producto_id"]

    def append_alerts(alerts: DataFrame, batch: MicroBatch) -> None:
        # AQE is disabled downstream of a stateful operator, so this join must handle product skew itself.
        products = catalogue(Star.open(batch.spark, source))
        enriched_alerts = lookup_join(
            checkpoint_to_parquet(alerts),
            products,
            "producto_id",
            by="mensaje_id",
            how="left",
        )
        batch.store(
            table_name, enriched_alerts.select(*columns, "producto", "cause", "margin")
        )

    loss_lines = (
        fill_defaults(
            read_stream(spark, source, LINE_FEED.name, files_per_batch), LINES
        )
        .withColumns(
            {
                "margin": exact_amount("margen").cast(_RAW_AMOUNT_TYPE),
                "cause": loss_cause(),
            }
        )
        .filter("precio_unitario = 0 OR margin < 0")
        .select(*columns, "cause", "margin")
        .transform(_deduplicate_messages)
    )
    return run_stream_to_table(
        loss_lines, target_folder(spark, target), table_name, on_batch=append_alerts
    )


def stream_order_amounts(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain the current amount of each order and flag orders whose header or lines are missing.

    Headers and lines are unioned into one stream of order parts, where headers have a null line number. This
    avoids a stream-stream outer join, which would have to drop late rows. Each batch upserts the latest parts of
    the affected orders and recomputes their totals. Deleted orders are soft-deleted, because a later message may
    restore them.
    """
    table_name = "order_amounts"
    parts_table = "order_parts"
    key = ["pedido_id"]
    headers = (
        read_stream(spark, source, ORDER_FEED.name, files_per_batch)
        .dropna(subset=key)
        .select(*MESSAGE_ORDER, "pedido_id", "borrado", "cliente_id", "estado")
    )
    lines = (
        fill_defaults(
            read_stream(spark, source, LINE_FEED.name, files_per_batch), LINES
        )
        .dropna(subset=["pedido_id", "linea", "cantidad", "precio_unitario"])
        .select(
            *MESSAGE_ORDER,
            "pedido_id",
            "linea",
            exact_amount("importe_neto").cast(_RAW_AMOUNT_TYPE).alias("net"),
        )
    )

    def upsert_order_amounts(parts: DataFrame, batch: MicroBatch) -> None:
        if (existing_parts := batch.stored(parts_table, parts.select(key))) is not None:
            parts = parts.unionByName(existing_parts)
        latest_parts = batch.store_and_read(
            parts_table,
            latest_per_key(parts, LINES.key, MESSAGE_ORDER),
            key,
            "pedido_id",
        )
        batch.store(table_name, _order_amounts(latest_parts), key, "pedido_id")

    amounts = run_stream_to_table(
        union_by_name([headers, lines]),
        target_folder(spark, target),
        table_name,
        on_batch=upsert_order_amounts,
    )
    return amounts.filter("NOT deleted").drop("deleted")


def _deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate messages by ID, regardless of how late the duplicates arrive.

    Streaming ``dropDuplicates`` shuffles every duplicate, so each Arrow batch is deduplicated before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(
                batch["mensaje_id"].to_numpy(), return_index=True
            )
            yield batch.take(first_indices)

    return messages.mapInArrow(deduplicate_batches, messages.schema).dropDuplicates(
        ["mensaje_id"]
    )


def _parse_order_state() -> Column:
    """Return the normalized ``state`` of an order message, or null if it is not recognized."""
    return (
        when(ORDER_FEED.is_deletion(), _DELETED_COLUMN)
        .otherwise(normalize_code("estado", ORDER_STATES))
        .alias("state")
    )


def _order_amounts(parts: DataFrame) -> DataFrame:
    line_count = count("linea")
    return parts.groupBy("pedido_id").agg(
        F.max("cliente_id").alias("cliente_id"),
        F.max("estado").alias("estado"),
        line_count.alias("line_count"),
        zeroifnull(F.sum("net")).cast(_RAW_AMOUNT_TYPE).alias("amount"),
        first_match(
            {"no lines": line_count == 0, "no header": line_count == count("*")},
            "complete",
        ).alias("match_state"),
        bool_or(ORDER_FEED.is_deletion()).alias("deleted"),
    )
