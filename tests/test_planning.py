"""Hash-based assignment and sampling, checked against pure Python reference implementations."""

import math
import zlib
from decimal import Decimal

import pytest
from xxhash import xxh64_intdigest

from tallyhouse import Star
from tallyhouse.operators.sampling import sample_combinations
from tallyhouse.plans.planning import cross_sample, hash_assignment, skewed_pick
from tests.compare import expected_result, make_df, run_sql, sorted_tuples
from tests.rows import customer, write_tables


def crc(*parts) -> int:
    return zlib.crc32("".join(map(str, parts)).encode())


def draw(*parts) -> Decimal:
    return Decimal(crc(*parts) % 10_000) / 10_000


def values(folder: str, column: str, table: str) -> list:
    return [
        value
        for (value,) in sorted_tuples(
            run_sql(folder, f"SELECT DISTINCT {column} FROM {table}")
        )
    ]


def lowest_hashes(left, right, size: int, salt: str) -> list[tuple]:
    hashed_pairs = sorted((crc(a, b, salt), a, b) for a in left for b in right)
    return sorted(
        (a, b, digest, rank)
        for rank, (digest, a, b) in enumerate(hashed_pairs[:size], 1)
    )


@pytest.fixture(params=["generated", "awkward", "empty"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def test_assigns_group_and_seller_by_customer_id_hash(either_session, tables):
    seller_ids = values(tables, "vendedor_id", "dim_vendedor")
    expected = []
    for key in values(tables, "cliente_id", "dim_cliente"):
        group = 1 + sum(
            draw(key, "freq") >= Decimal(threshold) for threshold in ("0.12", "0.45")
        )
        expected.append(
            (
                key,
                draw(key, "freq"),
                group,
                seller_ids[crc(key, "vend") % len(seller_ids)],
            )
        )
    assert sorted_tuples(hash_assignment(either_session, tables)) == expected


def test_assigns_null_seller_when_no_sellers_exist(spark, tmp_path):
    assert (
        hash_assignment(spark, write_tables(tmp_path, dim_cliente=[customer(1)]))
        .first()
        .vendedor_id
        is None
    )


@pytest.mark.parametrize("size", [1, 320])
def test_cross_sample_selects_combinations_with_lowest_hashes(spark, tables, size):
    inputs = values(tables, "cliente_id", "dim_cliente"), values(
        tables, "categoria", "dim_producto"
    )
    assert sorted_tuples(cross_sample(spark, tables, size=size)) == lowest_hashes(
        *inputs, size, "orden"
    )


@pytest.mark.parametrize("size", [2, 1000])
def test_sampling_widens_hash_range_until_sample_is_full_or_input_is_exhausted(
    spark, size
):
    high_hash_keys = [
        key
        for key in range(400)
        if min(crc(key, suffix, "s") for suffix in "añ") > 2**30
    ]
    inputs = make_df(spark, [(key,) for key in high_hash_keys], "key bigint"), make_df(
        spark, [("a",), ("ñ",)], "tail string"
    )
    assert sorted_tuples(sample_combinations(*inputs, size, "s")) == lowest_hashes(
        high_hash_keys, "añ", size, "s"
    )


def test_product_sampling_is_weighted_toward_best_sellers(spark, tables):
    ranked_sales = expected_result(tables, "product_figures").sort_by(
        [("units", "descending"), ("producto_id", "ascending")]
    )
    products = ranked_sales.select(["producto_id", "producto"]).to_pylist()
    expected = []
    for key in values(tables, "cliente_id", "dim_cliente"):
        uniform_draw = (xxh64_intdigest(f"{key}prod", seed=42) >> 11) / 2**53
        position = math.floor(uniform_draw**2.2 * len(products))
        expected.append((key, uniform_draw, position + 1, *products[position].values()))
    assert sorted_tuples(skewed_pick(spark, tables)) == expected


def test_product_sampling_covers_every_product_in_large_catalogue(spark):
    def make_table(num_rows: int, *exprs: str):
        return spark.range(num_rows).selectExpr(*exprs)

    prices = (
        "1.00 AS precio_unitario",
        "0.000 AS descuento_pct",
        "1.00 AS costo_unitario",
    )
    tables = {
        "dim_vendedor": make_table(1, "id AS vendedor_id"),
        "dim_cliente": make_table(1_500_000, "id AS cliente_id", "'Kiosco' AS canal"),
        "dim_producto": make_table(
            20_000, "id AS producto_id", "'' AS nombre", "'' AS categoria"
        ),
        "fact_pedido": make_table(
            1,
            "id AS pedido_id",
            "id AS cliente_id",
            "id AS vendedor_id",
            "'entregado' AS estado",
        ),
        "fact_pedido_item": make_table(
            20_000, "id % 1 AS pedido_id", "id AS producto_id", "1 AS cantidad", *prices
        ),
    }
    assert (
        skewed_pick(spark, Star(spark, tables.get))
        .select("producto_id")
        .distinct()
        .count()
        == 20_000
    )
