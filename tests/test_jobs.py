"""Test the persisted output, failure recovery and idempotency of the batch jobs."""

from decimal import Decimal

import pytest

from tallyhouse import Star, StoredTable
from tallyhouse.jobs.dashboards import semantic_layer_publish
from tallyhouse.jobs.feeds import (
    customer_feed_upsert,
    line_feed_upsert,
    order_feed_merge,
)
from tallyhouse.jobs.load import star_full_load
from tallyhouse.jobs.reporting import (
    REPORT_SETS,
    analysis_report_run,
    data_quality_audit,
    seller_call_list,
)
from tallyhouse.jobs.sheet import (
    customer_totals,
    merge_orders_incrementally,
    refresh_customer_360,
)
from tallyhouse.sources.schema import SHEET_TABLE
from tests.compare import assert_same_rows, expected_result, sorted_tuples
from tests.faults import Stopped, stop_before_storing
from tests.rows import customer, line, message, order, product, seller, write_tables

DIMENSIONS = {
    "dim_vendedor": [seller(1)],
    "dim_producto": [product(1)],
    "dim_cliente": [customer(1)],
}


def read_quarantined(spark, target, table: str, key: str) -> list[tuple]:
    return sorted_tuples(
        StoredTable(spark, target, table).quarantined().select(key, "broken_rule")
    )


def stored(spark, target, table: str, *columns: str) -> list[tuple]:
    return sorted_tuples(StoredTable(spark, target, table).read().select(*columns))


def test_full_load_quarantines_invalid_rows_and_overwrites_partial_load(
    spark, awkward, tmp_path
):
    target = tmp_path / "model"
    with stop_before_storing("fact_pedido_item"), pytest.raises(Stopped):
        star_full_load(spark, awkward, target=target)

    source = write_tables(
        tmp_path / "raw",
        dim_vendedor=[seller(1), seller(2, nombre=None)],
        dim_producto=[product(1), product(2), product(2, marca="Otra"), product(None)],
        dim_cliente=[
            customer(1, canal="ALMACEN", zona=None),
            customer(2, canal="Farmacia"),
        ],
        fact_pedido=[
            order(1, estado="Entregado"),
            order(2, cliente_id=2),
            order(3, vendedor_id=2),
            order(4, "2031-01-01"),
            order(5, canal_venta="Web "),
        ],
        fact_pedido_item=[
            line(1, 1, cantidad=3, descuento_pct="0.125"),
            line(1, 2, 2),
            line(2, 3),
            line(1, 4, cantidad=1000, precio_unitario="9999999999.99"),
        ],
    )
    assert sorted_tuples(star_full_load(spark, source, target=target)) == [
        ("dim_calendario", 730, 0),
        ("dim_cliente", 1, 1),
        ("dim_producto", 1, 3),
        ("dim_vendedor", 1, 1),
        ("fact_pedido", 1, 4),
        ("fact_pedido_item", 1, 3),
        ("mv_ficha_cliente", 1, 0),
    ]
    assert read_quarantined(spark, target, "dim_vendedor", "vendedor_id") == [
        (2, "nombre is missing")
    ]
    assert read_quarantined(spark, target, "dim_cliente", "canal") == [
        ("Farmacia", "canal is not a listed code")
    ]
    assert read_quarantined(spark, target, "dim_producto", "producto_id") == [
        (None, "producto_id is missing"),
        (2, "key is repeated"),
        (2, "key is repeated"),
    ]
    assert read_quarantined(spark, target, "fact_pedido", "pedido_id") == [
        (2, "cliente_id is not in dim_cliente"),
        (3, "vendedor_id is not in dim_vendedor"),
        (4, "fecha is not in dim_calendario"),
        (5, "canal_venta is not a listed code"),
    ]
    assert read_quarantined(spark, target, "fact_pedido_item", "linea") == [
        (2, "producto_id is not in dim_producto"),
        (3, "pedido_id is not in fact_pedido"),
        (4, "importe_bruto is too large"),
    ]
    amounts_df = Star.stored(spark, target).lines.select(
        "importe_bruto", "importe_neto", "margen"
    )
    assert sorted_tuples(amounts_df) == [(30, Decimal("26.25"), Decimal("8.25"))]
    assert sorted_tuples(spark.sql("SELECT canal, estado FROM sales_wide")) == [
        ("Almacén", "entregado")
    ]
    assert sorted_tuples(
        spark.sql("SELECT anio_mes, revenue FROM kpi_monthly_view")
    ) == [("2025-03", Decimal("26.25"))]
    assert sorted_tuples(spark.sql("SELECT severity FROM alerts_view")) == [
        ("baja",),
        ("media",),
    ]


def test_order_feed_cascades_deletes_and_is_idempotent(spark, tmp_path):
    messages = [
        message(1, 9, order(1, estado="CANCELADO")),
        message(2, 5, order(1, estado="pendiente")),
        message(3, 10, order(1, cliente_id=404)),
        message(4, 1, {"pedido_id": 2}, borrado=True),
        message(5, 1, {"pedido_id": 3}, borrado=True),
        message(6, 1, order(3)),
        message(7, 1, order(5)),
        message(8, 1, {}, borrado=True),
    ]
    facts = {
        "fact_pedido": [order(key) for key in range(1, 5)],
        "fact_pedido_item": [line(key) for key in range(1, 5)],
    }
    star = Star.open(
        spark,
        write_tables(tmp_path / "raw", **DIMENSIONS, **facts, stg_pedido=messages * 2),
    )
    target = tmp_path / "merged"
    with stop_before_storing("fact_pedido_item"), pytest.raises(Stopped):
        order_feed_merge(spark, star, target=target)

    merged_df = order_feed_merge(spark, star, target=target)
    assert sorted_tuples(merged_df.select("pedido_id", "estado", "outcome")) == [
        (1, "cancelado", "updated"),
        (3, "entregado", "updated"),
        (4, "entregado", "kept"),
        (5, "entregado", "inserted"),
    ]
    assert stored(spark, target, "fact_pedido_item", "pedido_id") == [(1,), (3,), (4,)]
    assert set(read_quarantined(spark, target, "stg_pedido", "mensaje_id")) == {
        (3, "cliente_id is not in dim_cliente"),
        (8, "pedido_id is missing"),
    }
    rerun_df = order_feed_merge(
        spark, star.with_tables({"fact_pedido": merged_df}), target=target
    )
    assert_same_rows(rerun_df.drop("outcome"), merged_df.drop("outcome"))


def test_line_feed_preserves_unchanged_lines_and_is_idempotent(spark, tmp_path):
    messages = [
        message(1, 1, line(1, 1, cantidad=3, descuento_pct=None)),
        message(2, 1, line(7, 1)),
        message(3, 1, line(8, 1)),
        message(4, 2, line(1, 1, cantidad=2_000_000_000, costo_unitario=900)),
    ]
    facts = {"fact_pedido": [order(1)], "fact_pedido_item": [line(1, 1), line(1, 2)]}
    feeds = {
        "stg_pedido_item": messages,
        "stg_pedido": [message(1, 1, {"pedido_id": 7})],
    }
    star = Star.open(
        spark, write_tables(tmp_path / "raw", **DIMENSIONS, **facts, **feeds)
    )
    target = tmp_path / "merged"
    expected = [(1, 1, 30), (1, 2, 10), (7, 1, 10)]

    changes_df = line_feed_upsert(spark, star, target=target)
    assert sorted_tuples(changes_df.select("pedido_id", "outcome", "net_change")) == [
        (1, "updated", 20),
        (7, "inserted", 10),
    ]
    assert (
        stored(spark, target, "fact_pedido_item", "pedido_id", "linea", "importe_neto")
        == expected
    )
    assert read_quarantined(spark, target, "stg_pedido_item", "mensaje_id") == [
        (3, "pedido_id is not in fact_pedido"),
        (4, "margen is too large"),
    ]
    merged_star = star.with_tables(
        {"fact_pedido_item": Star.stored(spark, target).lines}
    )
    rerun_df = line_feed_upsert(spark, merged_star, target=target)
    assert sorted_tuples(rerun_df.select("net_change")) == [(0,), (0,)]
    assert (
        stored(spark, target, "fact_pedido_item", "pedido_id", "linea", "importe_neto")
        == expected
    )


def test_customer_feed_is_idempotent(spark, awkward, tmp_path):
    star = Star.open(spark, awkward)
    merged_df = customer_feed_upsert(spark, star, target=tmp_path)
    rerun_df = customer_feed_upsert(
        spark, star.with_tables({"dim_cliente": merged_df}), target=tmp_path
    )
    assert_same_rows(rerun_df.drop("outcome"), merged_df.drop("outcome"))
    violated_rules = {
        rule
        for _, rule in read_quarantined(spark, tmp_path, "stg_cliente", "mensaje_id")
    }
    assert {
        "razon_social is too long",
        "zona is too long",
        "canal is not a listed code",
    } <= violated_rules


def test_reconciliation_flags_stale_customer_360_until_refreshed(spark, tmp_path):
    dimensions = {**DIMENSIONS, "dim_cliente": [customer(key) for key in range(1, 5)]}

    def write_source(*customer_ids: int) -> str:
        orders = [
            order(key, cliente_id=customer_id)
            for key, customer_id in enumerate(customer_ids)
        ]
        lines = [line(key) for key in range(len(customer_ids))]
        return write_tables(
            tmp_path / f"{len(customer_ids)}",
            **dimensions,
            fact_pedido=orders,
            fact_pedido_item=lines,
        )

    old_source = write_source(1, 2, 3)
    new_source = write_source(1, 2, 2, 4)
    target = tmp_path / "model"
    refresh_customer_360(spark, old_source, target=target)
    stale_df = customer_totals(spark, new_source, target=target).select(
        "cliente_id", "orders", "stored_orders", "agrees"
    )
    assert sorted_tuples(stale_df) == [
        (1, 1, 1, True),
        (2, 2, 1, False),
        (3, None, 1, False),
        (4, 1, None, False),
    ]

    semantic_layer_publish(spark, new_source, target=target)
    assert (
        sorted_tuples(
            customer_totals(spark, new_source, target=target).select("agrees")
        )
        == [(True,)] * 3
    )
    assert sorted_tuples(spark.sql(f"SELECT cliente_id FROM {SHEET_TABLE}")) == [
        (1,),
        (2,),
        (4,),
    ]
    assert len(set(stored(spark, target, SHEET_TABLE, "refreshed_at"))) == 1


def test_incremental_merge_matches_full_rebuild_after_failures_and_replays(
    spark, awkward, tmp_path
):
    star = Star.open(spark, awkward)
    order_ids = sorted(star.orders.toArrow()["pedido_id"].to_pylist())
    merge_orders_incrementally(star, tmp_path, through_order=order_ids[100])
    with stop_before_storing(SHEET_TABLE), pytest.raises(Stopped):
        merge_orders_incrementally(star, tmp_path, through_order=order_ids[400])
    for through_order in (
        order_ids[600],
        order_ids[600],
        order_ids[400],
        order_ids[-1],
    ):
        customer_360_df = merge_orders_incrementally(
            star, tmp_path, through_order=through_order
        )
    expected = expected_result(awkward, "customer_360")
    assert_same_rows(customer_360_df.select(expected.column_names), expected)


def test_audit_persists_detail_tables(spark, awkward, tmp_path):
    data_quality_audit(spark, awkward, target=tmp_path)
    for name in (
        "dq_overstatement",
        "dq_negative_margin",
        "dq_duplicate_names",
        "dq_inactive_days",
    ):
        assert_same_rows(
            StoredTable(spark, tmp_path, name).read(), expected_result(awkward, name)
        )


def test_report_run_resumes_without_rewriting_completed_reports(
    spark, awkward, tmp_path
):
    with stop_before_storing("alert_board"), pytest.raises(Stopped):
        analysis_report_run(spark, awkward, target=tmp_path)
    completed_folders = StoredTable(spark, tmp_path, "kpi_monthly_board").folders

    counts = dict(
        sorted_tuples(
            analysis_report_run(spark, awkward, target=tmp_path).select(
                "report", "row_count"
            )
        )
    )
    assert (
        StoredTable(spark, tmp_path, "kpi_monthly_board").folders == completed_folders
    )
    for name in (
        report.__name__ for reports in REPORT_SETS.values() for report in reports
    ):
        expected = expected_result(awkward, name)
        assert_same_rows(StoredTable(spark, tmp_path, name).read(), expected)
        assert counts[name] == expected.num_rows > 0


def test_report_run_recomputes_when_input_changes(spark, tmp_path):
    for days, cohorts in ((["2025-01-06"], 1), (["2025-01-06", "2025-02-03"], 2)):
        source = write_tables(
            tmp_path / "raw",
            fact_pedido=[order(key, day, key) for key, day in enumerate(days)],
        )
        counts_df = analysis_report_run(
            spark, source, target=tmp_path / "reports", report_sets="cohorts"
        )
        assert sorted_tuples(counts_df.select("row_count")) == [
            (0,),
            (cohorts,),
            (cohorts,),
            (cohorts,),
        ]


def test_report_run_rejects_unknown_report_set(spark, awkward):
    with pytest.raises(ValueError, match="weather"):
        analysis_report_run(spark, awkward, report_sets=["weather"])


def test_call_list_is_partitioned_by_seller_and_sorted(spark, awkward, tmp_path):
    calls_df = seller_call_list(spark, awkward, target=tmp_path)
    (folder,) = StoredTable(spark, tmp_path, "seller_call_list").folders
    partition_df = spark.read.parquet(f"{folder}/vendedor_id=1")
    assert_same_rows(
        partition_df, calls_df.filter("vendedor_id = 1").drop("vendedor_id")
    )
    assert partition_df.toArrow()["call_order"].to_pylist() == list(
        range(1, partition_df.count() + 1)
    )
