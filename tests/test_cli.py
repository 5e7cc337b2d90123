"""Test the command-line interface."""

import re
from pathlib import Path

import pytest

from tallyhouse import Star, StoredTable, registry
from tallyhouse.cli import main
from tallyhouse.sources.schema import SHEET_TABLE
from tallyhouse.sources.star import FILE_FORMATS
from tests.compare import assert_same_rows, expected_result, sorted_tuples
from tests.rows import customer, line, message, order, product, seller, write_tables


def test_cli_runs_report_with_options(spark, awkward, capsys):
    main(["month_count", awkward, "--year", "2025", "--month", "2"])
    assert "|2025-02 |0     |" in capsys.readouterr().out


def test_cli_shows_alerts_in_priority_order(spark, awkward, capsys):
    main(["alert_board", awkward, "--show", "5"])
    assert re.findall(r"\|(\d+) *\|$", capsys.readouterr().out, re.MULTILINE) == [
        "1",
        "2",
        "3",
        "4",
        "5",
    ]


@pytest.mark.parametrize("file_format", FILE_FORMATS)
def test_cli_exports_result(spark, awkward, tmp_path, file_format):
    export_args = ["--export", str(tmp_path / "out"), "--export-format", file_format]
    main(
        [
            "dq_inactive_days",
            awkward,
            "--period",
            "2024-09-01",
            "2026-08-31",
            *export_args,
        ]
    )
    reader = spark.read.format(file_format).options(**FILE_FORMATS[file_format])
    exported_df = reader.load(
        str(tmp_path / "out"),
        schema="dia_semana int, nombre_dia string, inactive_days bigint",
    )
    assert_same_rows(exported_df, expected_result(awkward, "dq_inactive_days"))


def test_cli_help_lists_all_entry_points(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(registry.entry_points()) <= set(capsys.readouterr().out.split())


def test_readme_lists_all_entry_points():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert set(registry.entry_points()) <= set(re.findall(r"`(\w+)`", readme))


def test_cli_applies_change_feeds_after_full_load(spark, tmp_path):
    raw_path = write_tables(
        tmp_path / "raw",
        dim_vendedor=[seller(1)],
        dim_producto=[product(1)],
        dim_cliente=[customer(1)],
        fact_pedido=[order(1), order(2)],
        fact_pedido_item=[line(1), line(2)],
    )
    landing_path = write_tables(
        tmp_path / "landing",
        stg_cliente=[message(1, 1, customer(2))],
        stg_pedido=[
            message(1, 2, order(3, cliente_id=2)),
            message(2, 3, {"pedido_id": 2}, borrado=True),
        ],
        stg_pedido_item=[
            message(1, 2, line(3, cantidad=4)),
            message(2, 4, line(1, cantidad=7)),
        ],
    )
    model_path = str(tmp_path / "model")
    main(["star_full_load", raw_path, "--target", model_path])
    for job in (
        "customer_feed_upsert",
        "order_feed_merge",
        "line_feed_upsert",
        "semantic_layer_publish",
    ):
        main(
            [
                job,
                model_path,
                "--source-format",
                "stored",
                "--feeds",
                landing_path,
                "--target",
                model_path,
            ]
        )

    assert sorted_tuples(
        Star.stored(spark, model_path).lines.select("pedido_id", "importe_neto")
    ) == [(1, 70), (3, 40)]
    customer_360_df = StoredTable(spark, model_path, SHEET_TABLE).read()
    assert sorted_tuples(customer_360_df.select("cliente_id", "orders", "revenue")) == [
        (1, 1, 70),
        (2, 1, 40),
    ]
