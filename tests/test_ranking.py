"""Range-partitioned ranking and selection match the results of a global sort."""

import math
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, lit, unix_date

from tallyhouse.operators.patterns import (
    filter_nth_highest,
    distinct_pairs,
    collect_item_sets,
    latest_per_key,
    merge_spans,
    top_per_group,
)
from tallyhouse.operators.quantiles import values_at_positions
from tallyhouse.operators.ranking import rank_rows, with_ranks, with_ntiles
from tallyhouse.operators.spines import replicate_rows
from tests.compare import assert_same_rows, make_df, sorted_tuples


def make_skewed_df(spark, size: int):
    """Build a DataFrame where about half the rows share a group and a third share a value. Both columns are nullable."""
    rng = random.Random(size)
    rows = []
    for key in range(size):
        group = rng.choice(["hot", "hot", "hot", None, "cold", f"g{key}"])
        rows.append((key, group, rng.choice([5, 5, None, -key, key % 7, 9])))
    return make_df(spark, rows, "id bigint, grp string, value bigint").repartition(3)


@pytest.mark.parametrize("size", [0, 1, 200])
def test_ranks_running_sums_and_totals_match_window_functions(either_session, size):
    df = make_skewed_df(either_session, size)
    window = "OVER (ORDER BY value DESC, id)"
    expected_df = df.selectExpr(
        "*",
        f"count(*) {window} AS place",
        f"sum(id) {window} AS running_id",
        "count(*) OVER () AS total_rows",
        "sum(id) OVER () AS total_id",
    )
    assert_same_rows(rank_rows(df, [desc("value"), "id"], running=["id"]), expected_df)


def test_ranks_restart_in_each_group(either_session):
    df = make_skewed_df(either_session, 200)
    window = "OVER (PARTITION BY grp ORDER BY value, id DESC)"
    expected_df = df.selectExpr(
        "*", f"count(*) {window} AS place", f"sum(id) {window} AS running_id"
    )
    assert_same_rows(
        rank_rows(df, ["value", desc("id")], within=["grp"], running=["id"]),
        expected_df,
    )


def test_ties_match_rank_and_dense_rank(either_session):
    df = make_skewed_df(either_session, 200)
    rank_exprs = (
        f"bigint({func}() OVER (ORDER BY value DESC)) AS value_{func}"
        for func in ("rank", "dense_rank")
    )
    assert_same_rows(with_ranks(df, "value"), df.selectExpr("*", *rank_exprs))


@pytest.mark.parametrize("size", [3, 5, 9, 203])
def test_with_ntiles_matches_builtin_ntile(at_scale, size):
    df = make_skewed_df(at_scale, size)
    expected_df = df.selectExpr(
        "*",
        "ntile(5) OVER (ORDER BY value, id) AS a",
        "ntile(5) OVER (ORDER BY grp, value, id) AS b",
    )
    assert_same_rows(
        with_ntiles(df, "id", 5, a=["value"], b=["grp", "value"]), expected_df
    )


def test_values_at_positions_matches_full_sort(either_session):
    rng = random.Random(1)
    groups = {
        "single": [4],
        "tied": [7] * 50,
        "close": [10**12 + offset for offset in range(101)],
        "wide": [
            0,
            0,
            2**62,
            -(2**62),
            *(rng.randrange(-500, 10**6) for _ in range(400)),
        ],
    }
    df = make_df(
        either_session,
        [(g, v) for g, values in groups.items() for v in values],
        "grp string, value bigint",
    )
    positions = {
        "low": lit(1),
        "middle": expr("(n + 1) div 2"),
        "high": expr("ceil(n * 0.9)"),
    }
    actual_df = values_at_positions(df, "grp", "value", **positions)
    expected = []
    for name, values in groups.items():
        n, ordered = len(values), sorted(values)
        expected.append(
            (
                name,
                n,
                ordered[0],
                ordered[(n - 1) // 2],
                ordered[math.ceil(n * 9 / 10) - 1],
            )
        )
    assert sorted_tuples(actual_df) == sorted(expected)


def test_nth_highest_counts_distinct_values(spark):
    df = make_df(spark, [(1, 9), (2, 9), (3, 4), (4, 4), (5, 1)], "id int, value int")
    assert sorted_tuples(filter_nth_highest(df, "value", 2).select("id")) == [
        (3,),
        (4,),
    ]
    assert filter_nth_highest(df, "value", 4).isEmpty()


def test_top_and_latest_rows_per_group(spark):
    df = make_df(
        spark,
        [("a", 1, 5), ("a", 2, 5), ("a", 3, 1), (None, 4, None)],
        "grp string, id int, value int",
    )
    top_df = top_per_group(df, ["grp"], [desc("value"), "id"], 1)
    assert sorted_tuples(top_df) == [(None, 4, None, 1), ("a", 1, 5, 1)]
    assert sorted_tuples(latest_per_key(df, ["grp"], ["value", "id"])) == [
        (None, None, 4),
        ("a", 5, 2),
    ]


def test_item_set_size_is_bounded_for_hot_key(spark):
    df = spark.range(-20_000, 20_000).selectExpr("'hot' AS owner", "id div 2 AS item")
    assert (
        collect_item_sets(df, ["owner"], "item").agg(F.max(F.size("items"))).first()[0]
        == 4096
    )
    assert_same_rows(distinct_pairs(df, "owner", "item"), df.distinct())


def test_merge_spans_handles_nested_intervals(spark):
    spans_df = make_df(
        spark, [(0, 30), (2, 2), (33, 33), (37, 37)], "first int, last int"
    ).selectExpr(
        "date_from_unix_date(first) AS first_day",
        "date_from_unix_date(last) AS last_day",
        "1 AS spans",
    )
    merged_df = merge_spans(spans_df, (), max_gap_days=3, summed=["spans"])
    epoch_days_df = merged_df.select(
        unix_date("first_day"), unix_date("last_day"), "spans"
    )
    assert sorted_tuples(epoch_days_df) == [(0, 33, 3), (37, 37, 1)]


def test_replicate_rows_distributes_copies_across_partitions(spark):
    df = make_df(
        spark, [(1, 0), (2, 1), (3, 10), (4, 95), (5, None)], "id int, wanted bigint"
    )
    replicated_df = replicate_rows(df, ["id"], "wanted", "number", chunk=10)
    assert sorted_tuples(replicated_df) == [
        (key, n, i + 1) for key, n in [(2, 1), (3, 10), (4, 95)] for i in range(n)
    ]
    assert (
        replicated_df.filter("id = 4")
        .selectExpr("spark_partition_id()")
        .distinct()
        .count()
        > 1
    )
