"""What matters on a cluster: what is read, what is shuffled, hot keys, and tasks that fail."""

import re
from dataclasses import replace

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tallyhouse import Star
from tallyhouse.jobs.reporting import analysis_report_run
from tallyhouse.jobs.sheet import refresh_customer_360
from tallyhouse.jobs.warehouse import warehouse_publish
from tallyhouse.operators.bitmaps import PackedKeys
from tallyhouse.operators.constraints import validate_rows
from tallyhouse.operators.patterns import with_match_flag
from tallyhouse.operators.ranking import rank_rows
from tallyhouse.operators.skew import salted_join
from tallyhouse.plans import (
    alerts,
    customers,
    kpis,
    model,
    pareto,
    products,
    quality,
    rfm,
    sales,
)
from tallyhouse.runtime import BROADCAST_ROWS
from tallyhouse.sources import schema
from tests.compare import (
    assert_same_rows,
    expected_result,
    make_df,
    run_sql,
    sorted_tuples,
)
from tests.rows import order, write_tables

PLAN_TITLE = "== Physical Plan =="


@pytest.fixture
def plan(spark, capsys, monkeypatch):
    """Gives a result's physical plan, after those of the checkpoints that were made on the way to it."""
    frame_class = type(spark.range(0))
    checkpoint = frame_class.checkpoint

    def explained_checkpoint(rows: DataFrame) -> DataFrame:
        rows.explain("formatted")
        return checkpoint(rows)

    monkeypatch.setattr(frame_class, "checkpoint", explained_checkpoint)

    def explain(rows: DataFrame) -> str:
        rows.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("report", "pushed"),
    [
        (
            kpis.month_count,
            "GreaterThanOrEqual(fecha,2026-07-01), LessThanOrEqual(fecha,2026-07-31)",
        ),
        (
            kpis.running_total_year,
            "GreaterThanOrEqual(fecha,2025-01-01), LessThanOrEqual(fecha,2025-12-31)",
        ),
        (kpis.channel_reach, "EqualTo(canal_venta,Web)"),
        (kpis.kpi_monthly_board, "EqualTo(estado,entregado)"),
    ],
)
def test_filters_reach_the_scan(spark, awkward, plan, report, pushed):
    assert any(
        pushed in filters
        for filters in re.findall(r"PushedFilters: (.*)", plan(report(spark, awkward)))
    )


def test_a_report_on_units_reads_no_prices(spark, awkward, plan):
    read = re.findall(
        r"ReadSchema: (.*)", plan(products.top_units_per_category(spark, awkward))
    )
    assert "struct<pedido_id:bigint,producto_id:bigint,cantidad:int>" in read


def test_lines_are_shuffled_for_product_totals_only_if_the_packed_orders_are_too_many(
    spark, awkward, plan
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def shuffle_keys() -> set[str]:
        last = plan(sales.product_sales(Star.open(session, awkward))).split(PLAN_TITLE)[
            -1
        ]
        return set(re.findall(r"hashpartitioning\((\w+)", last))

    assert shuffle_keys() == {"producto_id"}
    session.conf.set(BROADCAST_ROWS, "2")
    assert "pedido_id" in shuffle_keys() and "_run" not in shuffle_keys()


def test_packed_keys_join_and_mark_as_plain_joins_do(either_session):
    edges = [-(2**63), -65, -64, -1, 0, 63, 64, 2**40, 2**63 - 1]
    lookup = make_df(
        either_session,
        [(key, key % 2) for key in edges] + [(None, 5)],
        "id bigint, kind int",
    )
    rows = make_df(
        either_session,
        [(key,) for key in [*edges, *edges[:3], -63, 1, 62, 128, None]],
        "id bigint",
    )
    assert_same_rows(PackedKeys(lookup, "id").join(rows), rows.join(lookup, "id"))
    marked = PackedKeys(lookup.union(lookup).select("id"), "id").mark(rows, "found")
    assert_same_rows(marked, with_match_flag(rows, lookup, "id", "found"))


@pytest.mark.parametrize("report", [pareto.abc_customers, rfm.rfm_scores])
def test_many_customers_are_ranked_by_many_tasks(at_scale, awkward, report):
    assert report(at_scale, awkward).checkpoint().rdd.getNumPartitions() > 1


def test_many_rows_in_one_partition_are_ranked_in_ranges(at_scale):
    places = rank_rows(at_scale.range(300, numPartitions=1), ["id"])
    assert len(rows_per_task(places)) > 1 and places.filter("place <> id + 1").isEmpty()


def rows_per_task(rows: DataFrame) -> list[int]:
    tasks = rows.checkpoint().selectExpr("spark_partition_id() AS task")
    return [count for _, count in sorted_tuples(tasks.groupBy("task").count())]


@pytest.fixture(scope="module")
def lopsided(spark) -> Star:
    """90,000 orders of one line each, a third of them of one customer, in a session that broadcasts next to nothing."""
    session = spark.newSession()
    session.conf.set(BROADCAST_ROWS, "2")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "100")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.shuffle.partitions", "32")

    def table(spec: schema.TableSpec, count: int, **values: str) -> DataFrame:
        usual = {"string": "'entregado'", "date": "'2025-03-03'"}
        given = {
            name: usual.get(kind, "id % 1") for name, kind in spec.columns.items()
        } | values
        columns = (
            f"CAST({given[name]} AS {kind}) AS {name}"
            for name, kind in spec.columns.items()
        )
        return session.range(count, numPartitions=8).selectExpr(*columns)

    tables = {
        "dim_vendedor": table(schema.SELLERS, 1),
        "dim_producto": table(schema.PRODUCTS, 1),
        "dim_cliente": table(schema.CUSTOMERS, 90_000, cliente_id="id"),
        "fact_pedido": table(
            schema.ORDERS, 90_000, pedido_id="id", cliente_id="IF(id % 3 = 0, 0, id)"
        ),
        "fact_pedido_item": table(schema.LINES, 90_000, pedido_id="id"),
    }
    return Star(session, tables.get)


def validate_orders_against(star: Star, customers: DataFrame | PackedKeys) -> DataFrame:
    return validate_rows(
        star.orders,
        replace(schema.ORDERS, parents={"cliente_id": "customers"}),
        {"customers": customers},
    )


ORDERS_WITH_CUSTOMERS = {
    "billable orders": sales.billable_orders,
    "tickets": sales.tickets,
    "audit": quality._judged_orders,
    "parent check": lambda star: validate_orders_against(star, star.customers),
    "packed parent check": lambda star: validate_orders_against(
        star, PackedKeys(star.customers[["cliente_id"]], "cliente_id")
    ),
    "salted": lambda star: salted_join(
        star.orders, star.customers, "cliente_id", by="pedido_id"
    ),
}


@pytest.mark.parametrize("join", ORDERS_WITH_CUSTOMERS)
def test_a_hot_customer_is_split_where_customers_cannot_be_broadcast(lopsided, join):
    per_task = rows_per_task(ORDERS_WITH_CUSTOMERS[join](lopsided))
    assert sum(per_task) == 90_000 and max(per_task) < 9_000


def test_the_wide_sales_split_a_hot_customer_before_they_meet_the_lines(
    lopsided, capsys
):
    wide = model.sales_wide(lopsided.spark, lopsided)
    per_task = rows_per_task(wide)
    wide.explain()
    assert re.search(r"Join\(skew=true\) \[cliente_id", capsys.readouterr().out)
    assert sum(per_task) == 90_000 and max(per_task) < 9_000


@pytest.mark.parametrize(
    ("job", "passes"),
    [(customers.customer_360, 1), (alerts.alert_board, 1), (analysis_report_run, 2)],
)
def test_the_lines_are_not_read_again_and_again(spark, awkward, job, passes):
    star = Star.open(spark, awkward)
    seen = spark.sparkContext.accumulator(0)

    def counting(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    job(
        spark,
        star.with_tables(
            {"fact_pedido_item": star.lines.mapInArrow(counting, star.lines.schema)}
        ),
    ).collect()
    assert seen.value == passes * star.lines.count()


def test_tasks_that_fail_half_way_change_nothing(at_scale, awkward):
    def failing_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost on purpose")

    star = Star.open(at_scale, awkward)
    unreliable = star.with_tables(
        {"fact_pedido_item": star.lines.mapInArrow(failing_once, star.lines.schema)}
    )
    assert_same_rows(
        refresh_customer_360(at_scale, unreliable),
        expected_result(awkward, "customer_360"),
    )


def test_published_facts_join_without_a_shuffle(at_scale, awkward, tmp_path, plan):
    sizes = warehouse_publish(
        at_scale, awkward, target=tmp_path, database="bucketed", buckets=4
    )
    row_counts = dict(sorted_tuples(sizes.select("table_name", "row_count")))
    assert (
        row_counts["fact_pedido_item"]
        == run_sql(awkward, "FROM fact_pedido_item").num_rows
    )
    for view in ("kpi_monthly_view", "rfm_scores", "alerts_view"):
        assert_same_rows(
            at_scale.newSession().table(f"bucketed.{view}"),
            expected_result(awkward, view),
        )
        assert row_counts[view] == expected_result(awkward, view).num_rows
    for view, statement in (
        ("sales_wide", "sales_wide"),
        ("dim_calendario", "calendar_dim"),
    ):
        assert_same_rows(
            at_scale.newSession().table(f"bucketed.{view}"),
            expected_result(awkward, statement),
        )

    for report in (kpis.kpi_monthly_board, products.category_revenue):
        assert_same_rows(
            report(at_scale, Star.in_catalog(at_scale, "bucketed")),
            expected_result(awkward, report.__name__),
        )

    def order_totals(star: Star) -> DataFrame:
        dimensions = {
            "dim_producto": star.products.hint("broadcast"),
            "dim_vendedor": star.sellers.hint("broadcast"),
        }
        return sales.order_sales(star.with_tables(dimensions))

    assert "hashpartitioning" in plan(order_totals(Star.open(at_scale, awkward)))
    assert "hashpartitioning" not in plan(
        order_totals(Star.in_catalog(at_scale, "bucketed"))
    )

    def shuffles_lines(star: Star) -> bool:
        return any(
            "cantidad" in moved
            for moved in re.findall(
                r"\) Exchange\n(.*)", plan(sales.product_sales(star))
            )
        )

    assert shuffles_lines(Star.open(at_scale, awkward)) and not shuffles_lines(
        Star.in_catalog(at_scale, "bucketed")
    )


def test_a_new_release_replaces_the_published_one(spark, tmp_path):
    for orders in ([order(1), order(2)], [order(3)]):
        source = write_tables(tmp_path / f"raw{len(orders)}", fact_pedido=orders)
        warehouse_publish(
            spark, source, target=tmp_path / "warehouse", database="released", buckets=2
        )
    assert sorted_tuples(spark.table("released.fact_pedido").select("pedido_id")) == [
        (3,)
    ]


def test_a_named_database_is_not_pointed_at_scratch_files(spark, awkward):
    with pytest.raises(ValueError, match="target"):
        warehouse_publish(spark, awkward, database="production")
