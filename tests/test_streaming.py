"""Streaming jobs converge to the batch result regardless of arrival order or point of failure."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse import StoredTable, registry
from tallyhouse.runtime import BROADCAST_ROWS
from tallyhouse.streaming.runner import MicroBatch
from tests.awkward import make_edge_case_tables
from tests.compare import assert_same_rows, expected_result
from tests.faults import stop_after_storing, stop_before_storing
from tests.rows import line, message, order, product, write_rows, write_tables

# Maps each streaming job to its sink table and streaming source tables.
STREAMS = {
    "stream_daily_sales": ("daily_sales", ["fact_pedido_item"]),
    "stream_customer_spells": ("customer_spells", ["fact_pedido"]),
    "stream_order_state": ("order_state", ["stg_pedido"]),
    "stream_status_mix": ("status_mix", ["stg_pedido"]),
    "stream_line_alerts": ("line_alerts", ["stg_pedido_item"]),
    "stream_order_amounts": ("order_amounts", ["stg_pedido", "stg_pedido_item"]),
}


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_batch_result_with_out_of_order_data_and_restarts(
    at_scale, awkward, tmp_path, name
):
    sink_table, streaming_tables = STREAMS[name]
    source = tmp_path / "source"
    tables = make_edge_case_tables()
    for table, rows in tables.items():
        random.Random(1).shuffle(rows)
        if table in streaming_tables:
            (source / f"{table}.parquet").mkdir(parents=True)
        else:
            write_rows(source / f"{table}.parquet", table, rows)

    def write_source_files(part: int) -> None:
        for table in streaming_tables:
            write_rows(
                source / f"{table}.parquet" / f"{part}.parquet",
                table,
                tables[table][part::3],
            )

    def run_stream():
        return registry.entry_points()[name](
            at_scale, str(source), target=tmp_path / "target", files_per_batch=1
        )

    assert run_stream().isEmpty()
    for part, inject_failure in enumerate([stop_after_storing, stop_before_storing]):
        write_source_files(part)
        with inject_failure(sink_table), pytest.raises(
            StreamingQueryException, match="Stopped"
        ):
            run_stream()
    write_source_files(2)
    assert_same_rows(run_stream(), expected_result(awkward, name))
    assert_same_rows(run_stream(), expected_result(awkward, name))


@pytest.mark.parametrize("name", ["stream_order_state", "stream_line_alerts"])
def test_deduplicates_heavily_repeated_messages(spark, tmp_path, name):
    def make_duplicates(row: dict) -> list[dict]:
        return [message(1, 0, row)] * 25_000 + [message(2, 1, row)]

    source = write_tables(
        tmp_path,
        stg_pedido=make_duplicates(order(1)),
        stg_pedido_item=make_duplicates(line(1, precio_unitario=0)),
    )
    assert_same_rows(
        registry.entry_points()[name](spark, source), expected_result(source, name)
    )


def test_line_alerts_split_hot_key_when_products_cannot_be_broadcast(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(BROADCAST_ROWS, "2")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    zero_price_lines = [
        message(n, 0, line(n, producto_id=n if n % 3 else 0, precio_unitario=0))
        for n in range(3000)
    ]
    source = write_tables(
        tmp_path / "raw",
        dim_producto=list(map(product, range(3000))),
        stg_pedido_item=zero_price_lines,
    )
    alerts_df = registry.entry_points()["stream_line_alerts"](
        session, source, target=tmp_path
    )
    assert_same_rows(alerts_df, expected_result(source, "stream_line_alerts"))
    (folder,) = StoredTable(session, tmp_path, "line_alerts").folders
    assert (
        max(pq.read_metadata(file).num_rows for file in Path(folder).glob("*.parquet"))
        < 700
    )


def test_micro_batches_do_not_rewrite_unaffected_partitions(at_scale, tmp_path):
    source = tmp_path / "raw"
    run_stream = registry.entry_points()["stream_order_state"]
    write_rows(
        source / "stg_pedido.parquet/all.parquet",
        "stg_pedido",
        [message(n, 0, order(n)) for n in range(96)],
    )
    run_stream(at_scale, str(source), target=tmp_path)
    *untouched_folders, _ = StoredTable(at_scale, tmp_path, "order_state").folders
    for message_id in range(100, 120):
        write_rows(
            source / f"stg_pedido.parquet/{message_id}.parquet",
            "stg_pedido",
            [message(message_id, 1, order(90))],
        )
    states_df = run_stream(at_scale, str(source), target=tmp_path, files_per_batch=1)
    table = StoredTable(at_scale, tmp_path, "order_state")
    assert (
        len(untouched_folders) == 2
        and table.folders[:-1] == untouched_folders
        and table.notes == {"batch": 20}
    )
    assert (
        states_df.count() == 96
        and states_df.filter("pedido_id = 90").first().messages == 21
    )


def test_store_fails_when_table_is_ahead_of_checkpoint(spark, tmp_path):
    MicroBatch(spark, tmp_path, 5).store("t", spark.range(1))
    with pytest.raises(RuntimeError, match="ahead"):
        MicroBatch(spark, tmp_path, 0).store("t", spark.range(1))
