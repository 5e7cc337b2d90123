"""Tests for shuffle, sort and write volumes and task sizing when a batch is too large to broadcast."""

import re
import threading
import uuid
from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tallyhouse import Star, StoredTable, registry, runtime
from tallyhouse.operators.bitmaps import ChangedKeys
from tallyhouse.operators.suggestions import recommend_by_pairs
from tallyhouse.plans import sales
from tallyhouse.sources.star import Source
from tallyhouse.sources.tables import Partitioning
from tests.compare import assert_same_rows, expected_result, make_df
from tests.rows import customer, line, message, order, product, seller, write_tables

ORDERS, LINES_PER_ORDER = 600, 10
LINES = ORDERS * LINES_PER_ORDER


@pytest.fixture
def session(spark) -> SparkSession:
    """Return a session that can broadcast the order ID bitmaps of ``trade``, but not its CDC message keys."""
    session = spark.newSession()
    session.conf.set(runtime.BROADCAST_ROWS, "20")
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="module")
def trade(tmp_path_factory) -> str:
    """Write three months of orders and a CDC batch that updates a line in 40 of them and deletes one other order."""
    order_ids = range(ORDERS)
    return write_tables(
        tmp_path_factory.mktemp("trade"),
        dim_vendedor=[seller(1)],
        dim_producto=[product(n) for n in range(LINES_PER_ORDER)],
        dim_cliente=[customer(n) for n in range(10)],
        fact_pedido=[order(n, f"2025-0{3 + n // 200}-03", n % 10) for n in order_ids],
        fact_pedido_item=[
            line(n, k + 1, k) for n in order_ids for k in range(LINES_PER_ORDER)
        ],
        stg_pedido=[message(1, 0, order(7), borrado=True)],
        stg_pedido_item=[message(n, 0, line(n, cantidad=2)) for n in order_ids[::15]],
    )


@pytest.fixture
def writes(monkeypatch, capsys) -> list[tuple[str, str]]:
    """Capture the path and physical plan of every Parquet write."""
    captured = []
    original_write = DataFrameWriter.parquet
    lock = threading.Lock()

    def capture_write(writer: DataFrameWriter, path: str, **options) -> None:
        with lock:
            writer._df.explain("formatted")
            captured.append((path, capsys.readouterr().out))
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_write)
    return captured


def run_entry_point(
    name: str, session: SparkSession, source: Source, **options
) -> DataFrame:
    return registry.entry_points()[name](session, source, **options)


def write_plans_for_table(writes: list[tuple[str, str]], table: str) -> list[str]:
    return [plan for path, plan in writes if f"/{table}" in path]


def shuffled_columns(plan: str) -> set[str]:
    return set(re.findall(r"(\w+)#", " ".join(re.findall(r"\) Exchange\n(.*)", plan))))


def max_shuffle_rows(session: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the maximum number of shuffle records written by any of its stages."""
    sc = session.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    return max(
        store.lastStageAttempt(stage).shuffleWriteRecords()
        for stage in stages
        if tracker.getStageInfo(stage)
    )


def with_small_catalogue(session: SparkSession, source: Source) -> Star:
    star = Star.open(session, source)
    return star.with_tables({"dim_producto": star.products.hint("broadcast")})


@pytest.mark.parametrize("most", [0, 2, 20, 1000])
def test_changed_keys_filters_match_semi_and_anti_joins(session, most):
    session.conf.set(runtime.BROADCAST_ROWS, most)
    ids = [-(2**63), 2**63 - 1, None, *range(-150, 150)]
    keys_df = make_df(
        session,
        [(key, 1) for key in [*ids[:3], *ids[::7], *ids[::14]]],
        "id bigint, n int",
    )
    df = make_df(
        session,
        [(key, n, "x") for key in ids for n in (1, 1, 2, None)],
        "id bigint, n int, value string",
    )
    changed_keys = ChangedKeys(keys_df, "id")
    assert_same_rows(
        changed_keys.matching(df), df.join(keys_df, ["id", "n"], "left_semi")
    )
    assert_same_rows(
        changed_keys.others(df), df.join(keys_df, ["id", "n"], "left_anti")
    )


def test_partitioned_write_limits_rows_sorted_per_task(session, tmp_path):
    session.conf.set(runtime.SORTED_SPLIT_BYTES, 100_000)
    df = session.range(100_000, numPartitions=1).selectExpr(
        "id", "xxhash64(id) AS noise"
    )
    table = StoredTable(session, tmp_path, "numbers").replace(
        df, partitioning=Partitioning("id", 20)
    )
    per_file_df = (
        table.rewrite({0}, table.read()).read().groupBy("_metadata.file_path").count()
    )
    row_counts = [count for _, count in per_file_df.collect()]
    assert sum(row_counts) == 100_000 and max(row_counts) < 20_000


@pytest.mark.parametrize(
    ("given", "used"),
    [("1g", "20000000"), ("134217728b", "20000000"), ("16MB", "16MB")],
)
def test_small_splits_caps_and_restores_max_partition_bytes(session, given, used):
    conf_key = "spark.sql.files.maxPartitionBytes"
    session.conf.set(conf_key, given)
    with runtime.small_splits(session), runtime.small_splits(session):
        assert session.conf.get(conf_key) == used
    assert session.conf.get(conf_key) == given


def test_restatement_shuffles_only_sales_of_changed_orders(session, trade, writes):
    job_name = "monthly_sales_restatement"
    assert_same_rows(
        run_entry_point(job_name, session, trade), expected_result(trade, job_name)
    )
    initial_plan, restated_plan = write_plans_for_table(writes, "reported_sales")
    assert not shuffled_columns(initial_plan)
    assert "BroadcastHashJoin LeftAnti" in restated_plan
    assert (
        write_plans_for_table(writes, "restated_sales")[0].count(
            "BroadcastHashJoin LeftSemi"
        )
        == 3
    )


def test_full_load_and_nightly_update_each_write_lines_once(session, trade, writes):
    assert_same_rows(
        run_entry_point("nightly_star_update", session, trade),
        expected_result(trade, "nightly_star_update"),
    )
    assert len(write_plans_for_table(writes, "fact_pedido_item")) == 2


def test_order_delete_cascades_to_lines_after_cdc_message_is_removed(
    spark, trade, empty, tmp_path
):
    run_entry_point("star_full_load", spark, trade, target=tmp_path)
    run_entry_point(
        "order_feed_merge",
        spark,
        Star.stored(spark, tmp_path).with_feeds(trade),
        target=tmp_path,
        with_lines=False,
    )
    assert Star.stored(spark, tmp_path).lines.count() == LINES
    run_entry_point("nightly_star_update", spark, empty, target=tmp_path)
    assert Star.stored(spark, tmp_path).lines.count() == LINES - LINES_PER_ORDER


def test_full_load_does_not_shuffle_lines_when_order_bitmaps_exceed_broadcast_limit(
    session, trade, writes
):
    session.conf.set(runtime.BROADCAST_ROWS, 5)
    # High enough to broadcast the stored product IDs, but not the order IDs.
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1000")
    star = Star.open(session, trade)
    counts_df = run_entry_point(
        "star_full_load",
        session,
        star.with_tables({"fact_pedido": star.orders.filter("pedido_id <> 70")}),
    )
    assert (
        "fact_pedido_item",
        LINES - LINES_PER_ORDER,
        LINES_PER_ORDER,
    ) in counts_df.collect()
    assert "cantidad" not in shuffled_columns(
        write_plans_for_table(writes, "fact_pedido_item")[0]
    )


def test_uniqueness_check_does_not_shuffle_unchanged_keys(session, trade):
    expected = expected_result(trade, "check_unique")
    assert (
        max_shuffle_rows(
            session,
            lambda: assert_same_rows(
                run_entry_point("check_unique", session, trade), expected
            ),
        )
        < LINES / 5
    )


def test_upsert_preserves_unchanged_lines_without_shuffling_them(
    session, trade, tmp_path
):
    def upsert() -> None:
        assert_same_rows(
            run_entry_point("line_feed_upsert", session, trade, target=tmp_path),
            expected_result(trade, "line_feed_upsert"),
        )

    assert max_shuffle_rows(session, upsert) < LINES / 5
    assert Star.stored(session, tmp_path).lines.count() == LINES


def test_mart_is_repartitioned_by_month_before_denormalization(
    session, trade, writes, tmp_path
):
    session.conf.set(runtime.TASK_ROWS, 400)
    assert_same_rows(
        run_entry_point("sales_mart_publish", session, trade, target=tmp_path),
        expected_result(trade, "sales_mart_publish"),
    )
    (plan,) = write_plans_for_table(writes, "mart_sales_wide")
    assert not shuffled_columns(plan) & {
        "producto",
        "marca",
        "vendedor",
        "nombre_mes",
        "importe_neto",
    }
    wide_df = StoredTable(session, tmp_path, "mart_sales_wide").read()
    assert_same_rows(wide_df, expected_result(trade, "sales_wide"))
    assert 15 <= len(wide_df.inputFiles()) <= 17


def assert_lines_are_collected_after_their_shuffle(
    writes: list[tuple[str, str]],
) -> None:
    """Assert the order book uses the six partitions its row count requires and shuffles lines without derived amounts."""
    (plan,) = (
        plan
        for _, plan in writes
        if "collect_list" in plan and "precio_unitario" in plan
    )
    assert re.search(r"hashpartitioning\(pedido_id#\w+, 6\), REPARTITION_BY_NUM", plan)
    assert not shuffled_columns(plan) & {"buf", "net_cents"}


def test_report_run_aggregates_lines_after_shuffle(session, trade, writes):
    session.conf.set(runtime.TASK_ROWS, 400)
    run_entry_point(
        "analysis_report_run",
        session,
        with_small_catalogue(session, trade),
        report_sets="kpis",
    )
    assert_lines_are_collected_after_their_shuffle(writes)


def test_bucketed_lines_are_aggregated_without_shuffle(
    session, trade, writes, tmp_path
):
    run_entry_point(
        "warehouse_publish",
        session,
        trade,
        target=tmp_path,
        database="gathered",
        buckets=2,
    )
    star = Star.in_catalog(session, "gathered")
    run_entry_point(
        "analysis_report_run",
        session,
        with_small_catalogue(session, star),
        report_sets="kpis",
    )
    (plan,) = (
        plan
        for _, plan in writes
        if "collect_list" in plan and "precio_unitario" in plan
    )
    assert not shuffled_columns(plan) & {"buf", "items", "cantidad"}


def test_export_aggregates_lines_after_shuffle(session, trade, writes):
    session.conf.set(runtime.TASK_ROWS, 400)
    exported_df = run_entry_point(
        "ranked_lists_export",
        session,
        with_small_catalogue(session, trade),
        lists="abc_customers",
    )
    assert exported_df.count() == expected_result(trade, "abc_customers").num_rows
    assert_lines_are_collected_after_their_shuffle(writes)


@pytest.mark.parametrize("tasks", [3, 12])
def test_rollup_derives_partition_count_from_line_count(session, trade, writes, tasks):
    session.conf.set(runtime.TASK_ROWS, LINES // tasks)
    assert_same_rows(
        run_entry_point("sales_rollup", session, trade),
        expected_result(trade, "sales_rollup"),
    )
    (plan,) = write_plans_for_table(writes, "sales_rollup")
    assert re.search(
        rf"hashpartitioning\(pedido_id#\w+, {tasks}\), REPARTITION_BY_NUM", plan
    )


def test_seller_call_list_aggregates_lines_after_shuffle(session, trade, writes):
    session.conf.set(runtime.TASK_ROWS, 400)
    calls_df = run_entry_point(
        "seller_call_list", session, with_small_catalogue(session, trade)
    )
    assert_same_rows(calls_df, expected_result(trade, "seller_call_list"))
    assert_lines_are_collected_after_their_shuffle(writes)


def test_export_materializes_lines_once_without_derived_amounts(session, trade, writes):
    run_entry_point(
        "ranked_lists_export",
        session,
        with_small_catalogue(session, trade),
        lists=["basket_pairs", "alert_board"],
    )
    scratch_dfs = [
        session.read.parquet(path) for path, _ in writes if "/scratch-" in path
    ]
    (order_book_df,) = (df for df in scratch_dfs if "items" in df.columns)
    assert not set(order_book_df.selectExpr("inline(items)").columns) & {
        "gross_cents",
        "net_cents",
        "margin_cents",
    }


def test_whitespace_alert_does_not_shuffle_every_customer_category_pair(
    session, tmp_path
):
    customers, categories = range(20), range(140)
    source = write_tables(
        tmp_path,
        dim_vendedor=[seller(1)],
        dim_producto=[product(k, categoria=f"Rubro {k}") for k in categories],
        dim_cliente=[customer(n) for n in customers],
        fact_pedido=[order(n, cliente_id=n) for n in customers],
        fact_pedido_item=[
            line(n, k, k, cantidad=n + k)
            for n in customers
            for k in categories
            if k % len(customers) != n
        ],
    )
    star = Star.open(session, source).sharing()
    expected = expected_result(source, "alert_whitespace")
    session.conf.set(runtime.BROADCAST_ROWS, 1000)
    sales.order_book(star)
    shuffle_rows = max_shuffle_rows(
        session,
        lambda: assert_same_rows(
            run_entry_point("alert_whitespace", session, star), expected
        ),
    )
    assert (
        expected.num_rows == len(categories)
        and shuffle_rows < len(customers) * len(categories) / 5
    )


def test_next_product_aggregates_customer_products_after_range_partitioning(
    session, trade, writes
):
    session.conf.set(runtime.TASK_ROWS, 400)
    assert_same_rows(
        run_entry_point("next_product", session, trade),
        expected_result(trade, "next_product"),
    )
    (plan,) = (plan for _, plan in writes if "collect_set" in plan)
    assert re.search(
        r"rangepartitioning\(owner#.*, part#.*, 6\), REPARTITION_BY_NUM", plan
    )


def test_candidate_replication_does_not_grow_with_shuffle_partitions(session):
    num_cores = session.sparkContext.defaultParallelism
    num_items = 50
    session.conf.set("spark.sql.shuffle.partitions", 8 * num_cores)
    owned_df = session.range(4 * num_cores).selectExpr(
        "id AS owner", f"explode(sequence(1L, {num_items - 1})) AS item"
    )
    pairs_df = session.range(1, num_items).selectExpr(
        "0L AS item_a", "id AS item_b", "1L AS together"
    )
    recommendations_df = recommend_by_pairs(owned_df, pairs_df)
    assert (
        max_shuffle_rows(session, recommendations_df.collect)
        <= 2 * num_cores * num_items
    )
    assert sorted(recommendations_df.collect()) == [
        (owner, 0, num_items - 1) for owner in range(4 * num_cores)
    ]
