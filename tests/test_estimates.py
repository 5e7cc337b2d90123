"""Test that sketch-based estimates stay within their error bounds of the exact values."""

import math
from collections import defaultdict
from datetime import timedelta
from decimal import Decimal

import pytest

from tallyhouse.plans.estimates import (
    approx_active_customers,
    approx_product_reach,
    approx_ticket_percentiles,
)
from tests.compare import expected_result, sorted_tuples
from tests.rows import order, write_tables


@pytest.fixture(params=["generated", "awkward", "empty"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def assert_counts_close(rows: list[tuple], values_by_key: dict[tuple, list]) -> None:
    """Check rows of (key1, key2, exact count, approximate distinct count) against ``values_by_key``."""
    assert [row[:3] for row in rows] == sorted(
        (*key, len(group)) for key, group in values_by_key.items()
    )
    for *key, _, estimate in rows:
        exact = len(set(values_by_key[tuple(key)]))
        assert abs(estimate - exact) <= max(2, 0.05 * exact) and (estimate == 0) == (
            exact == 0
        )


def trailing_buyers(folder: str, days: int) -> dict[tuple, list]:
    orders = sorted_tuples(
        expected_result(folder, "deliveries").select(
            ["fecha", "canal_venta", "cliente_id"]
        )
    )
    calendar = (
        [
            orders[0][0] + timedelta(n)
            for n in range((orders[-1][0] - orders[0][0]).days + 1)
        ]
        if orders
        else []
    )
    buyers = {
        (day, channel): [] for channel in {row[1] for row in orders} for day in calendar
    }
    for day, channel, customer_id in orders:
        for offset in range(days):
            buyers.get((day + timedelta(offset), channel), []).append(customer_id)
    return buyers


@pytest.mark.parametrize("days", [90, 3])
def test_trailing_active_customers(spark, tables, days):
    assert_counts_close(
        sorted_tuples(approx_active_customers(spark, tables, days=days)),
        trailing_buyers(tables, days),
    )


def test_trailing_active_customers_at_high_cardinality(spark, tmp_path):
    orders = [
        order(order_id, f"2025-03-{1 + order_id % 28:02}", order_id * 7919 % 50_021)
        for order_id in range(120_000)
    ]
    folder = write_tables(tmp_path, fact_pedido=orders)
    assert_counts_close(
        sorted_tuples(approx_active_customers(spark, folder, days=10)),
        trailing_buyers(folder, 10),
    )


def test_product_reach(spark, tables):
    buyers = defaultdict(list)
    for product_id, day, customer_id in sorted_tuples(
        expected_result(tables, "sale_lines").select(
            ["producto_id", "fecha", "cliente_id"]
        )
    ):
        for period in (f"{day.year}-Q{(day.month + 2) // 3}", str(day.year), "all"):
            buyers[product_id, period].append(customer_id)
    assert_counts_close(sorted_tuples(approx_product_reach(spark, tables)), buyers)


def test_ticket_percentiles(spark, tables):
    order_values = defaultdict(list)
    for shop_type, month, cents in sorted_tuples(
        expected_result(tables, "order_tickets").select(["canal", "anio_mes", "net"])
    ):
        order_values[shop_type, month].append(Decimal(cents) / 100)
    rows = sorted_tuples(approx_ticket_percentiles(spark, tables))
    assert [row[:3] for row in rows] == [
        (*key, len(group)) for key, group in order_values.items()
    ]
    for shop_type, month, n, median, p90 in rows:
        for estimate, pct in ((median, 50), (p90, 90)):
            min_rank = max(1, (pct - 1) * n // 100)
            max_rank = min(n, math.ceil((pct + 1) * n / 100))
            assert (
                order_values[shop_type, month][min_rank - 1]
                <= estimate
                <= order_values[shop_type, month][max_rank - 1]
            )
        assert median <= p90
