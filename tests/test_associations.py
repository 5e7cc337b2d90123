"""Test pair counts, itemsets, recommendations, connected components and fuzzy matching against brute force."""

import random
from collections import Counter
from itertools import combinations, product

import numpy as np
import pytest

from tallyhouse.operators.components import connected_components
from tallyhouse.operators.cooccurrence import pair_counts
from tallyhouse.operators.factorization import factorize
from tallyhouse.operators.itemsets import frequent_itemsets, build_initial_prefixes
from tallyhouse.operators.suggestions import recommend_by_factors, recommend_by_pairs
from tallyhouse.operators.typos import fuzzy_match_edges
from tallyhouse.plans.baskets import basket_pairs, category_affinity
from tests.awkward import make_edge_case_tables
from tests.compare import assert_same_rows, expected_result, make_df, sorted_tuples
from tests.rows import write_tables


def make_baskets_df(spark, baskets: list[list[int]], weight: int = 1):
    rows = [
        (basket_id, sorted(items), weight) for basket_id, items in enumerate(baskets)
    ]
    return make_df(spark, rows, "basket bigint, items array<bigint>, weight bigint")


def reference_components(edges) -> list[tuple]:
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return sorted(
        (node, min(component), len(component)) for node, component in components.items()
    )


@pytest.mark.parametrize(("tile", "min_together"), [(256, 1), (4, 1), (4, 12)])
def test_pair_counts_with_duplicate_items_and_large_baskets(spark, tile, min_together):
    rng = random.Random(2)
    baskets = [
        [rng.randrange(25) for _ in range(rng.choice([0, 1, 2, 4, 5, 40]))]
        for _ in range(40)
    ]
    baskets.append([100] * 6 + [101])
    cooccurrences = Counter(
        (a, b) for items in baskets for a, b in product(items, items) if a < b
    )
    support = Counter(item for items in baskets for item in set(items))
    expected = [
        (a, b, 2 * n, 2 * support[a], 2 * support[b])
        for (a, b), n in cooccurrences.items()
        if 2 * n >= min_together
    ]

    pairs_df = pair_counts(
        make_baskets_df(spark, baskets, weight=2), min_together, tile
    )
    assert sorted_tuples(
        pairs_df.select("item_a", "item_b", "together", "baskets_a", "baskets_b")
    ) == sorted(expected)


def test_basket_pairs_can_count_distinct_orders(spark, awkward):
    pairs_df = basket_pairs(spark, awkward, min_together=10, distinct_orders=True)
    expected = [
        (a, b, orders)
        for a, b, _, orders in sorted_tuples(expected_result(awkward, "line_pairs"))
        if a < b < 99 and orders >= 10
    ]
    assert (
        sorted_tuples(pairs_df.select("producto_id_a", "producto_id_b", "together"))
        == expected
    )


@pytest.mark.parametrize("categories", [63, 64], ids=["as bits", "as sets"])
def test_affinity_with_many_categories(spark, tmp_path, categories):
    tables = make_edge_case_tables()
    products = tables["dim_producto"]
    num_missing = categories - len({row["categoria"] for row in products})
    unsold = [
        {**products[0], "producto_id": 1000 + i, "categoria": f"A{i}"}
        for i in range(num_missing)
    ]
    folder = write_tables(tmp_path, **{**tables, "dim_producto": products + unsold})
    assert_same_rows(
        category_affinity(spark, folder), expected_result(folder, "category_affinity")
    )


@pytest.mark.parametrize(("max_size", "tile"), [(2, 256), (5, 256), (5, 3)])
def test_frequent_itemsets_respect_max_size(spark, max_size, tile):
    rng = random.Random(3)
    baskets = [list(range(9))] * 4 + [
        rng.sample(range(14), rng.randrange(8)) for _ in range(60)
    ]
    support = Counter(
        s
        for items in baskets
        for size in range(2, max_size + 1)
        for s in combinations(sorted(items), size)
    )
    itemsets_df = frequent_itemsets(make_baskets_df(spark, baskets), 4, max_size, tile)
    assert sorted_tuples(itemsets_df) == sorted(
        (list(items), count) for items, count in support.items() if count >= 4
    )


def test_initial_prefixes_prune_infrequent_items_and_partition_large_basket(spark):
    prefixes_df = build_initial_prefixes(
        make_baskets_df(spark, [list(range(3000))]), spark.range(0, 3000, 3), tile=10
    )
    partitions_df = (
        prefixes_df.selectExpr("spark_partition_id() AS task", "size(rest) AS items")
        .groupBy("task")
        .sum("items")
    )
    partition_sizes = [item_count for _, item_count in sorted_tuples(partitions_df)]
    assert (
        sum(partition_sizes) == 1000 * 999 // 2
        and max(partition_sizes) < sum(partition_sizes) / 4
    )


@pytest.mark.parametrize(
    "limits",
    [(100, 1000), (3, 1000), (3, 4)],
    ids=["one tile", "many tiles", "many blocks"],
)
def test_recommend_by_pairs_returns_top_unseen_item(spark, limits):
    rng = random.Random(4)
    pairs = {
        pair: rng.randrange(1, 4)
        for pair in combinations(range(-2, 10), 2)
        if rng.random() < 0.4
    }
    items_by_user = {
        user: rng.sample(range(-2, 12), rng.randrange(1, 6)) for user in range(40)
    }
    items_by_user |= {40: list(range(-2, 12)), 41: [11]}
    expected = []
    for user, items in items_by_user.items():
        scores = {
            c: sum(pairs.get((min(c, i), max(c, i)), 0) for i in items)
            for c in range(-2, 10)
            if c not in items
        }
        if any(scores.values()):
            expected.append((user, max(scores, key=scores.get), max(scores.values())))

    interactions_df = make_df(
        spark,
        [(u, i) for u, items in items_by_user.items() for i in items * 2],
        "owner bigint, item bigint",
    )
    counts_df = make_df(
        spark,
        [(*pair, n) for pair, n in pairs.items()],
        "item_a bigint, item_b bigint, together bigint",
    )
    assert (
        sorted_tuples(recommend_by_pairs(interactions_df, counts_df, *limits))
        == expected
    )


@pytest.mark.parametrize(
    "limits",
    [(1000, 100), (1000, 2), (12, 2)],
    ids=["one tile", "many tiles", "three blocks"],
)
def test_recommend_by_factors_returns_top_unseen_items(spark, limits):
    user_factors, item_factors = np.random.default_rng(5).normal(size=(2, 10, 3))
    interactions = [
        (user, item) for user in range(10) for item in range(user + 1) if user > 0
    ]
    expected = [
        (user, item, rank)
        for user in range(10)
        for rank, item in enumerate(
            [
                i
                for i in np.argsort(-item_factors @ user_factors[user])
                if (user, i) not in interactions
            ][:3],
            1,
        )
    ]
    recommendations_df = recommend_by_factors(
        make_df(
            spark,
            list(enumerate(user_factors.tolist())),
            "owner bigint, factors array<double>",
        ),
        make_df(
            spark,
            list(enumerate(item_factors.tolist())),
            "item bigint, factors array<double>",
        ),
        make_df(spark, interactions, "owner bigint, item bigint"),
        3,
        *limits,
    )
    assert sorted_tuples(recommendations_df) == sorted(expected)


def test_factorize_reconstructs_low_rank_matrix(either_session):
    purchase_patterns = [[0, 1, 2], [2, 3], [5, 2**40]]
    items_by_user = {2**40 + i: purchase_patterns[i % 3] for i in range(10)}
    chunked_rows = [
        (user, chunk)
        for user, items in items_by_user.items()
        for chunk in (items[:1], items[1:])
    ]
    item_counts = Counter(item for items in items_by_user.values() for item in items)
    user_factors_df, item_factors_df = factorize(
        make_df(either_session, chunked_rows, "owner bigint, items array<bigint>"),
        make_df(either_session, list(item_counts.items()), "item bigint, count bigint"),
        rank=4,
        passes=1,
        seed=1,
    )
    scores = {
        (user, item): np.dot(x, y)
        for (user, x), (item, y) in product(
            sorted_tuples(user_factors_df), sorted_tuples(item_factors_df)
        )
    }
    expected = {
        (user, item): float(item in items_by_user[user])
        for user, item in product(items_by_user, item_counts)
    }
    assert scores == pytest.approx(expected, abs=1e-5)


def test_connected_components_with_chains_stars_and_duplicate_edges(either_session):
    nodes = random.Random(6).sample(range(-50, 50), 70)
    chain = nodes[:30]
    star = nodes[30:50]
    pairs = nodes[50:]
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((star[0], leaf) for leaf in star[1:]),
    ]
    edges += [*zip(pairs[::2], pairs[1::2], strict=True), edges[0], edges[0][::-1]]
    assert sorted_tuples(
        connected_components(make_df(either_session, edges, "a bigint, b bigint"))
    ) == reference_components(edges)


def test_fuzzy_match_components_equal_all_pairs_comparison(spark):
    def is_within_one_edit(x: str, y: str) -> bool:
        if len(x) == len(y):
            return sum(a != b for a, b in zip(x, y, strict=True)) <= 1
        shorter, longer = sorted((x, y), key=len)
        return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))

    rng = random.Random(7)
    texts = [
        "",
        "ab",
        "ba",
        *("".join(rng.choices("ab🛒", k=rng.randrange(1, 9))) for _ in range(200)),
    ]
    rows = [
        (row_id, f"town {row_id % 5 // 3}", text) for row_id, text in enumerate(texts)
    ]
    expected = [
        (a[0], b[0])
        for a, b in combinations(rows, 2)
        if a[1] == b[1] and is_within_one_edit(a[2], b[2])
    ]
    edges = sorted_tuples(
        fuzzy_match_edges(make_df(spark, rows, "id bigint, block string, text string"))
    )
    assert reference_components(edges) == reference_components(expected)


def test_fuzzy_match_emits_one_edge_per_exact_duplicate(spark):
    df = spark.range(5000).selectExpr(
        "id", "'town' AS block", "'despensa central' AS text"
    )
    assert fuzzy_match_edges(df).count() == 4999
