"""Incremental nightly jobs: resulting data, partitions read and rewritten, and idempotency."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyhouse import Star, StoredTable
from tallyhouse.jobs.feeds import (
    customer_feed_upsert,
    line_feed_upsert,
    order_feed_merge,
)
from tallyhouse.jobs.load import star_full_load
from tallyhouse.jobs.master_data import customer_history, customer_master_merge
from tallyhouse.jobs.nightly import monthly_sales_restatement, nightly_star_update
from tallyhouse.jobs.reporting import ranked_lists_export
from tallyhouse.jobs.sheet import customer_360_incremental
from tallyhouse.jobs.warehouse import daily_figures, sales_mart_publish
from tallyhouse.plans.customers import customer_360
from tallyhouse.plans.kpis import month_count
from tallyhouse.plans.quality import duplicate_orders
from tallyhouse.runtime import PARTITION_IDS
from tallyhouse.sources.schema import SHEET_TABLE
from tests.compare import assert_same_rows, expected_result, sorted_tuples
from tests.faults import Stopped, stop_before_storing
from tests.rows import customer, line, message, order, product, seller, write_tables

MODEL = {
    "dim_vendedor": [seller(1)],
    "dim_producto": [product(1), product(2)],
    "dim_cliente": [customer(key) for key in range(1, 8)],
    "fact_pedido": [
        order(
            100 * key,
            f"2025-0{key}-03",
            key,
            estado="pendiente" if key == 1 else "entregado",
        )
        for key in range(1, 8)
    ],
    "fact_pedido_item": [line(100 * key) for key in range(1, 8)],
}

# A pending order is delivered, one is cancelled, one moves to a new customer, one is deleted and a line is corrected.
FEEDS = {
    "stg_cliente": [message(1, 1, customer(8)), message(2, 1, customer(6, zona="Sur"))],
    "stg_pedido": [
        message(1, 2, order(100, "2025-01-03", 1)),
        message(2, 2, order(200, "2025-02-03", 2, estado="cancelado")),
        message(3, 2, order(300, "2025-03-03", 8)),
        message(4, 2, {"pedido_id": 400}, borrado=True),
    ],
    "stg_pedido_item": [
        message(1, 3, line(500, 1, 2, cantidad=3)),
        message(2, 3, line(400, 2)),
    ],
}


@pytest.fixture(scope="module")
def session(spark):
    """Return a session that puts each test order in its own ID range partition."""
    session = spark.newSession()
    session.conf.set(PARTITION_IDS, "2")
    session.conf.set("spark.sql.shuffle.partitions", "10")
    return session


@pytest.fixture
def source(tmp_path) -> str:
    return write_tables(tmp_path / "raw", **MODEL, **FEEDS)


def folders(spark, target, table_name: str) -> set[str]:
    return set(StoredTable(spark, target, table_name).folders)


def assert_sheet_is_current(spark, target) -> None:
    expected_df = customer_360(spark, Star.stored(spark, target))
    assert_same_rows(
        StoredTable(spark, target, SHEET_TABLE).read().select(expected_df.columns),
        expected_df,
    )


def test_incremental_customer_360_matches_full_refresh_for_all_change_types(
    session, source, tmp_path
):
    def load_star() -> Star:
        return Star.stored(session, tmp_path).with_feeds(source)

    def run_incremental() -> dict:
        return dict(
            sorted_tuples(
                customer_360_incremental(session, load_star(), target=tmp_path).select(
                    "cliente_id", "outcome"
                )
            )
        )

    star_full_load(session, source, target=tmp_path)
    initial_folders = folders(session, tmp_path, SHEET_TABLE)
    assert (
        set(run_incremental().values()) == {"kept"}
        and folders(session, tmp_path, SHEET_TABLE) == initial_folders
    )

    customer_feed_upsert(session, load_star(), target=tmp_path)
    order_feed_merge(session, load_star(), target=tmp_path)
    line_feed_upsert(session, load_star(), target=tmp_path, announced_orders=False)
    assert run_incremental() == {
        1: "inserted",
        5: "updated",
        6: "kept",
        7: "kept",
        8: "inserted",
    }
    assert_sheet_is_current(session, tmp_path)
    assert (
        load_star().lines.join(load_star().orders, "pedido_id", "left_anti").isEmpty()
    )


def test_nightly_update_recovers_from_failures_and_rewrites_only_changed_partitions(
    session, source, tmp_path
):
    def get_fact_folders() -> tuple[set[str], set[str]]:
        return folders(session, tmp_path, "fact_pedido"), folders(
            session, tmp_path, "fact_pedido_item"
        )

    with stop_before_storing("fact_pedido"), pytest.raises(Stopped):
        nightly_star_update(session, source, target=tmp_path)
    with stop_before_storing("line_changes"), pytest.raises(Stopped):
        nightly_star_update(session, source, target=tmp_path)
    assert_same_rows(
        nightly_star_update(session, source, target=tmp_path),
        expected_result(source, "nightly_star_update"),
    )
    before = get_fact_folders()

    new_rows = {
        "stg_pedido": order(700, "2026-09-02", 7),
        "stg_pedido_item": line(700, 2),
    }
    feeds = {name: [*FEEDS[name], message(9, 9, row)] for name, row in new_rows.items()}
    landing = write_tables(tmp_path / "landing", **feeds)
    nightly_star_update(
        session, landing, target=tmp_path, period=(date(2024, 9, 1), date(2026, 12, 31))
    )
    assert [
        (len(old - new), len(new - old))
        for old, new in zip(before, get_fact_folders(), strict=True)
    ] == [(1, 1), (1, 1)]
    assert_sheet_is_current(session, tmp_path)

    march_df = month_count(session, Star.stored(session, tmp_path), year=2025, month=3)
    assert march_df.first().orders == 1 and {
        Path(file).parent.name for file in march_df.inputFiles()
    } == {"part=202503"}

    StoredTable(session, tmp_path, "dim_producto").replace(
        Star.open(session, source).products.limit(0)
    )
    with pytest.raises(RuntimeError, match="without a parent"):
        nightly_star_update(session, landing, target=tmp_path)


def test_restatement_rewrites_changed_months_once(session, source, tmp_path):
    with stop_before_storing("sales_restatement"), pytest.raises(Stopped):
        monthly_sales_restatement(session, source, target=tmp_path)
    versions = [folders(session, tmp_path, "reported_sales")]
    for _ in range(2):
        restatement_df = monthly_sales_restatement(session, source, target=tmp_path)
        assert_same_rows(
            restatement_df, expected_result(source, "monthly_sales_restatement")
        )
        versions.append(folders(session, tmp_path, "reported_sales"))
    assert {folder[-2:] for folder in versions[0] & versions[1]} == {
        "03",
        "06",
        "07",
    } and versions[1] == versions[2]

    original_source = write_tables(tmp_path / "unchanged", **MODEL)
    star_full_load(session, original_source, target=tmp_path)
    reverted_df = monthly_sales_restatement(
        session, original_source, target=tmp_path
    ).select("anio_mes", "revenue_after")
    assert sorted_tuples(reverted_df) == sorted_tuples(
        restatement_df.select("anio_mes", "revenue_before")
    )


def test_customer_history_orders_late_arriving_messages_across_runs(spark, tmp_path):
    for run_index, zones in enumerate([{10: "Sur", 30: "Sur"}, {20: None}]):
        messages = [
            message(minute, minute, customer(1, zona=zone))
            for minute, zone in zones.items()
        ]
        current_customers = [customer(1, zona=["Norte", "Sur"][run_index])]
        source = write_tables(
            tmp_path / f"{run_index}",
            dim_cliente=current_customers,
            stg_cliente=messages,
        )
        history_df = customer_history(spark, source, target=tmp_path)
    assert sorted_tuples(history_df.select("version_no", "zona")) == [
        (1, "Norte"),
        (2, "Sur"),
        (3, None),
        (4, "Sur"),
    ]


def test_customer_master_merge_rejects_source_as_target(spark, tmp_path):
    with pytest.raises(ValueError, match="target of its own"):
        customer_master_merge(spark, Star.stored(spark, tmp_path), target=tmp_path)


def test_mart_is_readable_from_new_session_and_prunes_partitions_by_date(
    spark, source, tmp_path
):
    daily_totals = sales_mart_publish(
        spark, source, target=tmp_path, database="mart"
    ).toArrow()
    for database in ("mart", "global_temp"):
        for view, query_name in (
            ("sales_wide", "sales_wide"),
            ("dim_calendario", "calendar_dim"),
        ):
            assert_same_rows(
                spark.newSession().table(f"{database}.{view}"),
                expected_result(source, query_name),
            )

    # Corrupt the other months' files so the read fails unless their partitions are pruned.
    for file in tmp_path.glob("mart_sales_wide/*/anio_mes=2025-0[!2]/*.parquet"):
        file.write_bytes(bytes(file.stat().st_size))
    for database in ("mart", "global_temp"):
        february_df = daily_figures(
            spark.newSession(), database, date(2025, 2, 2), date(2025, 2, 28)
        )
        assert sorted_tuples(february_df) == sorted_tuples(daily_totals)[32:59]


def test_ranked_list_export_preserves_sort_order_across_files(
    at_scale, awkward, tmp_path
):
    count = ranked_lists_export(
        at_scale, awkward, target=tmp_path, lists="abc_customers"
    ).count()
    (folder,) = StoredTable(at_scale, tmp_path, "abc_customers_list").folders
    exported = pq.read_table(sorted(Path(folder).glob("*.parquet")))
    assert (
        exported["position"].to_pylist()
        == exported["place"].to_pylist()
        == list(range(1, count + 1))
    )


def test_duplicate_orders_require_same_multiset_of_lines(either_session, tmp_path):
    baskets = {
        1: [1, 1, 2],
        2: [2, 1, 1],
        3: [1, 2, 2],
        4: [1, 2],
        5: [1, 2, 1],
        6: [],
        7: [],
        8: [1, 1, 2],
    }
    orders = [order(key, vendedor_id=key, cliente_id=1 + key // 8) for key in baskets]
    lines = [
        line(key, n, item, costo_unitario=key)
        for key, items in baskets.items()
        for n, item in enumerate(items)
    ]
    duplicates_df = duplicate_orders(
        either_session,
        write_tables(tmp_path, fact_pedido=orders, fact_pedido_item=lines),
    )
    assert sorted_tuples(duplicates_df.drop("cliente_id", "fecha")) == [
        (2, 1, 3, 3, 30),
        (5, 1, 3, 3, 30),
    ]
