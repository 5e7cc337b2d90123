"""Every query with a reference SQL implementation returns exactly the same result as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyhouse import plain_sql, registry
from tallyhouse.ordering import report_sort_order
from tests.awkward import make_edge_case_tables
from tests.compare import assert_same_rows, expected_result
from tests.rows import write_tables

QUERIES = {
    name: query
    for name, query in registry.entry_points().items()
    if name in plain_sql.names()
}

# Queries that divide by a total or compare against a fraction of it.
SHARES = """
    abc_customers abc_customers_summary abc_products_summary above_group_mean category_share delisting_candidates
    dq_overstatement kpi_monthly_board low_margin_leaders nth_by_value pareto_thresholds rfm_segment_summary
    sales_summary seasonality_index seller_scoreboard share_within_group top_n_per_category top_products
""".split()

CASES = [
    *(("spark", "generated", name) for name in QUERIES),
    *(("at_scale", "awkward", name) for name in QUERIES),
    *(("spark", "empty", name) for name in QUERIES),
    *(
        ("spark", dataset, name)
        for dataset in ("all_returned", "all_zero")
        for name in SHARES
    ),
]


def _write_scaled_quantities(factor: int, folder) -> str:
    tables = make_edge_case_tables()
    lines = [
        {**row, "cantidad": row["cantidad"] * factor}
        for row in tables["fact_pedido_item"]
    ]
    return write_tables(folder, **{**tables, "fact_pedido_item": lines})


@pytest.fixture(scope="module")
def all_returned(tmp_path_factory) -> str:
    """Write tables with negative totals, which reverse every share-of-total inequality."""
    return _write_scaled_quantities(-1, tmp_path_factory.mktemp("returned"))


@pytest.fixture(scope="module")
def all_zero(tmp_path_factory) -> str:
    """Write tables with zero totals, so all values tie and shares are undefined."""
    return _write_scaled_quantities(0, tmp_path_factory.mktemp("zero"))


def _run(name: str, session, folder: str):
    result_df = QUERIES[name](session, folder)
    assert (
        result_df.orderBy(report_sort_order(name, result_df.columns)).columns
        == result_df.columns
    )
    return result_df.toArrow(), expected_result(folder, name)


@pytest.fixture(scope="module")
def runs(request):
    """Run the selected cases concurrently, since each is a sequence of tiny Spark jobs that mostly waits."""
    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (session, dataset, name): pool.submit(
                _run, name, *map(request.getfixturevalue, (session, dataset))
            )
            for session, dataset, name in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids=lambda case: "-".join(case[1:]))
def test_query_matches_reference_sql(runs, case):
    assert_same_rows(*runs.pop(case).result())
