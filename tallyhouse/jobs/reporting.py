"""Scheduled report runs: the audit, the full analysis, and the sellers' call lists."""

import hashlib
from collections.abc import Callable, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, desc, lit, struct

from tallyhouse.functions.columns import integer_divide
from tallyhouse.operators.patterns import union_by_name, with_match_flag
from tallyhouse.operators.ranking import rank_rows
from tallyhouse.ordering import ACTION_LISTS, report_sort_order
from tallyhouse.plans import (
    alerts,
    baskets,
    cohorts,
    kpis,
    pareto,
    products,
    quality,
    rfm,
)
from tallyhouse.runtime import run_concurrently, spread, target_folder
from tallyhouse.sources.files import Folder
from tallyhouse.sources.schema import TABLES
from tallyhouse.sources.star import Source, Star
from tallyhouse.sources.tables import StoredTable

Report = Callable[[SparkSession, Source], DataFrame]

AUDIT_REPORTS: tuple[Report, ...] = (
    quality.audit_summary,
    quality.dq_overstatement,
    quality.dq_negative_margin,
    quality.dq_duplicate_names,
    quality.dq_inactive_days,
)

REPORT_SETS: dict[str, tuple[Report, ...]] = {
    "kpis": (
        kpis.kpi_monthly_board,
        kpis.growth_real_vs_nominal,
        kpis.seasonality_index,
        kpis.weekday_profile,
        kpis.seller_scoreboard,
    ),
    "products": (
        products.top_products,
        products.top_n_per_category,
        products.rank_family,
        products.low_margin_leaders,
        products.category_channel_pivot,
    ),
    "pareto": (
        pareto.abc_customers,
        pareto.abc_customers_summary,
        pareto.abc_products_summary,
        pareto.pareto_thresholds,
    ),
    "rfm": (
        rfm.rfm_scores,
        rfm.rfm_segment_summary,
        rfm.rfm_at_risk_top,
        rfm.rfm_matrix,
        rfm.rfm_by_channel,
    ),
    "cohorts": (
        cohorts.cohort_counts,
        cohorts.cohort_retention_pct,
        cohorts.customer_flow,
        cohorts.cohort_value,
    ),
    "alerts": (
        alerts.alert_dormant,
        alerts.alert_volume_drop,
        alerts.alert_whitespace,
        alerts.alert_sustained_decline,
        alerts.alert_board,
    ),
    "baskets": (baskets.basket_pairs, baskets.category_affinity, baskets.next_product),
}

# A seller's list is written in files of at most this many calls.
_CALLS_PER_FILE = 1_000_000


def data_quality_audit(
    spark: SparkSession, source: Source, *, target: str | None = None
) -> DataFrame:
    """Audit the model before any figure is reported: store all findings, and return their one-row summary."""
    star, target = Star.open(spark, source).sharing(), target_folder(spark, target)
    summary, *_ = run_concurrently(
        spark, *(partial(_store, report, star, target) for report in AUDIT_REPORTS)
    )
    return summary.read()


def analysis_report_run(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    report_sets: str | Sequence[str] = tuple(REPORT_SETS),
    run_id: str | None = None,
) -> DataFrame:
    """Write all sets of reports, or the named ones, and return each report's number of stored rows.

    Reports run side by side and compute their common totals once. A restart under the same ``run_id`` keeps the
    reports that the run has finished. For a source folder the id defaults to a digest of its files' sizes and
    times, so new input is a new run.
    """
    wanted = {report_sets} if isinstance(report_sets, str) else set(report_sets)
    if not wanted or not wanted <= set(REPORT_SETS):
        raise ValueError(
            f"Choose report sets from {list(REPORT_SETS)}, not {sorted(wanted)}"
        )
    star, target = Star.open(spark, source).sharing(), target_folder(spark, target)
    if run_id is None and not isinstance(source, Star):
        run_id = _input_digest(Folder(spark, source))

    def write(report_set: str, report: Report) -> dict[str, str | int]:
        row_count = _store(report, star, target, run_id).read().count()
        return {
            "report": report.__name__,
            "report_set": report_set,
            "row_count": row_count,
        }

    counts = run_concurrently(
        spark,
        *(
            partial(write, name, report)
            for name in wanted
            for report in REPORT_SETS[name]
        ),
    )
    return spark.createDataFrame(pa.Table.from_pylist(counts))


def seller_call_list(
    spark: SparkSession, source: Source, *, target: str | None = None
) -> DataFrame:
    """Each seller's Monday calls: at-risk customers by value, with ABC class, dormancy and a product to offer.

    The table is partitioned by seller, so each can be given the folder of their own list.
    """
    star = Star.open(spark, source).sharing()
    inputs = (
        rfm.rfm_scores,
        pareto.abc_customers,
        alerts.alert_dormant,
        baskets.next_product,
    )
    scores, classes, dormant, offers = run_concurrently(
        spark, *(partial(report, spark, star) for report in inputs)
    )
    calls = (
        with_match_flag(
            scores.filter(rfm.is_at_risk()), dormant, "cliente_id", "is_dormant"
        )
        .select(
            "cliente_id",
            "razon_social",
            "segment",
            "recency_days",
            "monetary",
            "is_dormant",
        )
        .join(
            alerts.buying_rhythm(star).select("cliente_id", "vendedor_id"), "cliente_id"
        )
        .join(classes.select("cliente_id", "abc_class"), "cliente_id")
        .join(
            offers.select(
                "cliente_id", col("producto_id").alias("suggested_producto_id")
            ),
            "cliente_id",
            "left",
        )
    )
    ordered = rank_rows(calls, [desc("monetary"), "cliente_id"], within=["vendedor_id"])
    lists = spread(
        ordered, "vendedor_id", integer_divide("place", _CALLS_PER_FILE)
    ).select(
        "cliente_id",
        "vendedor_id",
        col("place").alias("call_order"),
        "razon_social",
        "segment",
        "recency_days",
        "monetary",
        "abc_class",
        "is_dormant",
        "suggested_producto_id",
    )
    table = StoredTable(spark, target_folder(spark, target), "seller_call_list")
    return table.replace(
        lists.sortWithinPartitions("vendedor_id", "call_order"),
        partition_by=["vendedor_id"],
    ).read()


def ranked_lists_export(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    lists: str | Sequence[str] = tuple(ACTION_LISTS),
) -> DataFrame:
    """Hand out the sales team's action lists whole, or the named ones, each with its most urgent row first.

    Each is stored as ``<name>_list``, with all its columns and a ``position``, in files that follow that order. The
    result names every stored row by its list, its position and the values of its key.
    """
    wanted = {lists} if isinstance(lists, str) else set(lists)
    if not wanted or not wanted <= set(ACTION_LISTS):
        raise ValueError(
            f"Choose lists from {list(ACTION_LISTS)}, not {sorted(wanted)}"
        )
    star, target = Star.open(spark, source).sharing(), target_folder(spark, target)
    reports = {
        report.__name__: report
        for reports in REPORT_SETS.values()
        for report in reports
    }

    def export(name: str) -> DataFrame:
        rows = reports[name](spark, star)
        # Nested, because a list may have a column ``place`` of its own.
        numbered = rank_rows(
            rows.select(struct("*").alias("row")),
            report_sort_order(name, rows.columns, "row."),
        )
        listed = numbered.select(col("place").alias("position"), "row.*").orderBy(
            "position"
        )
        key = concat_ws("|", *ACTION_LISTS[name][1].split())
        stored = StoredTable(spark, target, f"{name}_list").replace(listed).read()
        return stored.select(
            lit(name).alias("report"), "position", key.alias("row_key")
        )

    return union_by_name(
        run_concurrently(spark, *(partial(export, name) for name in sorted(wanted)))
    )


def _store(
    report: Report, star: Star, target: str, run_id: str | None = None
) -> StoredTable:
    """Store a report under its own name, unless the run ``run_id`` has done so already."""
    table = StoredTable(star.spark, target, report.__name__)
    if run_id is None or table.notes.get("run_id") != run_id:
        table.replace(report(star.spark, star), run_id=run_id)
    return table


def _input_digest(folder: Folder) -> str:
    signatures = "\n".join(folder.signature(f"{spec.name}.parquet") for spec in TABLES)
    return hashlib.sha256(signatures.encode()).hexdigest()
