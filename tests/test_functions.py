"""Test exact arithmetic, text normalization and lookups against plain Python reference results."""

from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql.functions import col, dense_rank, lit

from tallyhouse.functions.columns import to_exact_decimal, lookup
from tallyhouse.functions.money import (
    percent,
    ratio,
    ratio_sort_key,
    subtotal_cents,
    sum_cents,
    sum_subtotals,
    truncated_ratio,
)
from tallyhouse.functions.text import (
    fold_case_and_accents,
    normalize_code,
    normalize_text,
)
from tallyhouse.operators.amounts import with_amounts, with_cents
from tallyhouse.sources.schema import SHOP_TYPES
from tests.compare import make_df, sorted_tuples

few_large_examples = settings(
    max_examples=5, deadline=None, derandomize=True, database=None
)
LINE_SCHEMA = "cantidad int, precio_unitario decimal(12,2), descuento_pct decimal(4,3), costo_unitario decimal(12,2)"


def amount_strategy(limit: str, places: int = 2):
    return st.decimals(f"-{limit}", limit, places=places)


def line_strategy():
    return st.tuples(
        st.integers(-999, 999),
        amount_strategy("9999999"),
        amount_strategy("9.999", 3),
        amount_strategy("9999999"),
    )


def round_half_away_from_zero(value: Fraction, scale: int) -> Decimal:
    unscaled = int(abs(value) * 10**scale + Fraction(1, 2))
    return Decimal(unscaled if value > 0 else -unscaled).scaleb(-scale)


@few_large_examples
@given(
    st.lists(
        st.tuples(amount_strategy("999999999999.99"), amount_strategy("9999999.99")),
        min_size=50,
    )
)
@example(
    [
        (Decimal(a), Decimal(b))
        for a in ("1", "-1", "0", "0.01")
        for b in ("2", "-2", "0", "20")
    ]
)
@example([(Decimal("4999999999999999.99"), Decimal("10000000000000000.00"))])
def test_ratios_round_once_half_away_from_zero(spark, pairs):
    df = make_df(spark, pairs, "a decimal(37,2), b decimal(37,2)")
    for a, b, rounded_ratio, pct in sorted_tuples(
        df.select("*", ratio("a", "b"), percent("a", "b"))
    ):
        exact = Fraction(a) / Fraction(b) if b else None
        assert (rounded_ratio, pct) == (
            (
                round_half_away_from_zero(exact, 0),
                round_half_away_from_zero(100 * exact, 1),
            )
            if b
            else (None, None)
        )


@few_large_examples
@given(st.lists(line_strategy(), min_size=50))
@example([(q, Decimal("0.05"), Decimal("0.1"), Decimal("0.09")) for q in (1, -1, 0)])
@example([(100, Decimal("9999999999.99"), Decimal("0.001"), Decimal("9999999999.99"))])
def test_line_amounts_match_in_decimals_and_cents(spark, lines):
    for row in with_cents(with_amounts(make_df(spark, lines, LINE_SCHEMA))).collect():
        gross = row.cantidad * row.precio_unitario
        net = gross * (1 - row.descuento_pct)
        margin = net - row.cantidad * row.costo_unitario
        expected = [
            amount.quantize(Decimal("0.01"), ROUND_HALF_UP)
            for amount in (gross, net, margin)
        ]
        assert [row.importe_bruto, row.importe_neto, row.margen] == expected
        assert [row.gross_cents, row.net_cents, row.margin_cents] == [
            100 * amount for amount in expected
        ]


@pytest.mark.parametrize("cents", [99_999_999_999_999, -99_999_999_999_999])
def test_sum_is_exact_beyond_long_range(spark, cents):
    df = spark.range(500_000).withColumn("cents", lit(cents))
    subtotals_df = df.groupBy(col("id") % 2).agg(subtotal_cents("cents").alias("half"))
    assert df.agg(sum_cents("cents")).first()[0] == Decimal(cents * 5_000)
    assert subtotals_df.agg(sum_subtotals("half")).first()[0] == Decimal(cents * 5_000)


def test_ratio_sort_key_orders_beyond_double_precision(spark):
    big = 10**17
    pairs = [
        (big, big + 1),
        (big + 1, big + 2),
        (1, 3),
        (2, 6),
        (-1, 3),
        (1, -3),
        (-big, big + 1),
        (0, 5),
        (7, 2),
    ]
    df = make_df(
        spark,
        [(Decimal(a), Decimal(b)) for a, b in pairs],
        "a decimal(37,2), b decimal(37,2)",
    )
    ranked_df = df.withColumn(
        "place", dense_rank().over(Window.orderBy(ratio_sort_key("a", "b")))
    )
    sorted_ratios = sorted({Fraction(a, b) for a, b in pairs})
    assert all(
        sorted_ratios[rank - 1] == Fraction(a) / Fraction(b)
        for a, b, rank in sorted_tuples(ranked_df)
    )


def test_truncated_ratio_accepts_max_precision_numerator(spark):
    df = make_df(
        spark,
        [(Decimal(-(10**33)), Decimal(3 * 10**17))],
        "a decimal(38,4), b decimal(37,2)",
    )
    assert df.select(truncated_ratio(col("a"), col("b"))).first()[0] == Decimal(
        "-3333333333333333.333333"
    )


def test_folding_changes_only_case_and_accents(spark):
    cases = {
        "ÑANDÚ": "nandu",
        "Ñandú": "nandu",
        "İstanbul Việt": "istanbul viet",
        "ΆΛΦΑ Ёж": "αλφα еж",
        " Straße,\tØ ": " straße,\tø ",
        "山が한🛒≠": "山が한🛒≠",
        "": "",
        None: None,
    }
    df = make_df(spark, [(text,) for text in cases], "text string")
    assert (
        dict(sorted_tuples(df.withColumn("folded", fold_case_and_accents("text"))))
        == cases
    )


def test_normalize_text_collapses_spaces_and_preserves_tabs(spark):
    assert (
        spark.range(1).select(normalize_text(lit("  Á   b\t\tc "))).first()[0]
        == "a b\t\tc"
    )


def test_normalize_code_ignores_case_and_accents_but_rejects_padding(spark):
    cases = {
        "Almacén": "Almacén",
        "ALMACEN": "Almacén",
        "almacén": "Almacén",
        "Kiosco ": None,
        "": None,
        None: None,
    }
    df = make_df(spark, [(text,) for text in cases], "text string")
    assert (
        dict(sorted_tuples(df.withColumn("code", normalize_code("text", SHOP_TYPES))))
        == cases
    )


@pytest.mark.parametrize(
    "value", ["it's", "a\\'b\\", "${spark.app.name}", "\n%_", 7, None]
)
def test_lookup_returns_values_unchanged(spark, value):
    keys_df = make_df(spark, [("known",), ("unknown",), (None,)], "key string")
    rows = keys_df.withColumn("entry", lookup("key", {"known": value})).collect()
    assert dict(rows) == {"known": value, "unknown": None, None: None}


def test_to_exact_decimal_avoids_float_rounding_in_comparisons(spark):
    above_threshold_df = make_df(
        spark, [(Decimal("0.090000000000000000001"),)], "share decimal(22,21)"
    )
    assert above_threshold_df.filter(col("share") > to_exact_decimal(0.09)).count() == 1
