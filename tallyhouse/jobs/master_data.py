"""Customer master data management: version history and merging of duplicate customers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, zeroifnull

from tallyhouse.jobs.feeds import ingest_customer_messages
from tallyhouse.operators.patterns import latest_per_key, union_by_name
from tallyhouse.operators.ranking import rank_rows
from tallyhouse.operators.skew import lookup_join
from tallyhouse.plans import rfm, sales
from tallyhouse.plans.customers import duplicate_customer_clusters
from tallyhouse.runtime import run_concurrently, checkpoint_to_parquet, target_folder
from tallyhouse.sources.schema import CUSTOMERS, ORDERS
from tallyhouse.sources.star import Source, Star
from tallyhouse.sources.tables import StoredTable

_ATTRIBUTES = [column for column in CUSTOMERS.columns if column not in CUSTOMERS.key]


def customer_history(
    spark: SparkSession, source: Source, *, target: str | None = None
) -> DataFrame:
    """Maintain an SCD Type 2 customer history with validity intervals, for point-in-time reporting.

    A message starts a new version unless its attributes match the previous one. No-op messages are still retained in
    ``customer_states``, because a late message in a later run may fall between the two. Adjacent rows are matched by
    a self-join on row number, so a customer with many messages does not skew the work onto a single task.
    """
    star = Star.open(spark, source)
    target = target_folder(spark, target)
    states = StoredTable(spark, target, "customer_states")
    source_customers = star.customers.select(*CUSTOMERS.columns)
    known_states = (
        [states.read(), source_customers.join(states.read(), "cliente_id", "left_anti")]
        if states.exists
        else [source_customers]
    )
    all_states = union_by_name([*known_states, ingest_customer_messages(star, target)])
    states.replace(
        latest_per_key(all_states, ["cliente_id", "registrado_en"], ["mensaje_id"])
    )

    state_rows = states.read().select(
        "cliente_id", "registrado_en", struct(_ATTRIBUTES).alias("row")
    )
    state_rows = state_rows.withColumnRenamed("registrado_en", "valid_from")
    version_starts = (
        _with_adjacent_value(state_rows, -1, "row")
        .filter("NOT row <=> neighbour")
        .select(state_rows.columns)
    )
    versions = _with_adjacent_value(version_starts, 1, "valid_from").selectExpr(
        *("cliente_id", "int(place) AS version_no", "row.*", "valid_from"),
        *("neighbour AS valid_to", "neighbour IS NULL AS is_current"),
    )
    return StoredTable(spark, target, "customer_history").replace(versions).read()


def customer_master_merge(
    spark: SparkSession, source: Source, *, target: str | None = None
) -> DataFrame:
    """Merge duplicate customers into their master record and return their RFM segments before and after.

    Writes ``customer_masters`` and the merged customer and order tables, and verifies that the order count, revenue
    and margin are unchanged. If the source is a stored model, the target must be a different directory.
    """
    star, target = Star.open(spark, source), target_folder(spark, target)
    customers, orders = (
        StoredTable(spark, target, spec.name) for spec in (CUSTOMERS, ORDERS)
    )
    if (
        source_orders := star.stored_table(ORDERS.name)
    ) and source_orders.path == orders.path:
        raise ValueError(
            "The merge leaves its source as it is, so it needs a target of its own."
        )

    master_mapping = duplicate_customer_clusters(spark, star).select(
        "cliente_id", "master_cliente_id"
    )
    master_mapping = (
        StoredTable(spark, target, "customer_masters").replace(master_mapping).read()
    )
    duplicates = master_mapping.filter("cliente_id <> master_cliente_id")
    remapped_orders = lookup_join(
        star.orders, duplicates, "cliente_id", by="pedido_id", how="left"
    )
    remapped_orders = remapped_orders.withColumn(
        "cliente_id", coalesce("master_cliente_id", "cliente_id")
    ).select(*ORDERS.columns)
    run_concurrently(
        spark,
        lambda: customers.replace(
            star.customers.join(duplicates, "cliente_id", "left_anti")
        ),
        lambda: orders.replace(remapped_orders, partitioning=star.partitioning(ORDERS)),
    )

    merged_star = star.with_tables(
        {CUSTOMERS.name: customers.read(), ORDERS.name: orders.read()}
    )
    (rfm_before, old_totals), (rfm_after, new_totals) = run_concurrently(
        spark,
        lambda: _compute_rfm_snapshot(star, "before"),
        lambda: _compute_rfm_snapshot(merged_star, "after"),
    )
    if old_totals != new_totals:
        raise RuntimeError(
            f"The merge changed orders, revenue and margin from {old_totals} to {new_totals}."
        )
    moved_order_counts = (
        star.orders.groupBy("cliente_id")
        .count()
        .join(duplicates, "cliente_id", "left_semi")
    )
    rfm_after = rfm_after.withColumnRenamed("cliente_id", "master_cliente_id")
    return (
        lookup_join(
            master_mapping, rfm_after, "master_cliente_id", by="cliente_id", how="left"
        )
        .join(rfm_before, "cliente_id", "left")
        .join(moved_order_counts, "cliente_id", "left")
        .select(
            *master_mapping.columns,
            zeroifnull("count").alias("orders_moved"),
            *rfm_before.columns[1:],
            *rfm_after.columns[1:],
        )
    )


def _with_adjacent_value(df: DataFrame, offset: int, column: str) -> DataFrame:
    """Add ``place``, the chronological row number per customer, and ``neighbour``, ``column`` at a row ``offset``."""
    ranked = checkpoint_to_parquet(rank_rows(df, ["valid_from"], within=["cliente_id"]))
    shifted = ranked.select(
        "cliente_id",
        (col("place") - offset).alias("place"),
        col(column).alias("neighbour"),
    )
    return ranked.join(shifted, ["cliente_id", "place"], "left")


def _compute_rfm_snapshot(star: Star, suffix: str) -> tuple[DataFrame, tuple]:
    """Return per-customer frequency, monetary value and segment, plus the total order count, revenue and margin."""
    totals = checkpoint_to_parquet(
        sales.customer_sales(star).drop("idle_days", *_ATTRIBUTES)
    )
    metrics = {
        "frequency": "orders",
        "monetary": "CAST(margin AS decimal(20,2))",
        "segment": "segment",
    }
    select_exprs = (f"{expr} AS {name}_{suffix}" for name, expr in metrics.items())
    scores = rfm.with_rfm_segments(totals).selectExpr("cliente_id", *select_exprs)
    return scores, (
        star.orders.count(),
        *totals.agg(F.sum("revenue"), F.sum("margin")).first(),
    )
