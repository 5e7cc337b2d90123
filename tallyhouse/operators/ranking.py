"""Exact ranks, running sums and ntiles that scale to any number of rows.

An unpartitioned window sorts everything in one task, and a partitioned one does so for its largest group.
Such windows are used only when a count shows that the rows fit in one task. Otherwise the rows are range
partitioned, and each partition is numbered independently and offset by the totals of the preceding ones. Sort orders
end in a unique key, so heavily tied values or one huge group can span several partitions.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    dense_rank,
    desc,
    equal_null,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    ntile,
    rank,
    sort_array,
    spark_partition_id,
    struct,
    zeroifnull,
)

from tallyhouse.functions.columns import ColumnOrName, first_match
from tallyhouse.runtime import checkpoint, run_concurrently, fits_one_task

_RANGE_COLUMN = "_range"


def rank_rows(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    *,
    within: Sequence[str] = (),
    running: Sequence[str] = (),
) -> DataFrame:
    """Add the 1-based row number ``place`` and a running sum ``running_<c>`` for each column ``c`` in ``running``.

    ``order_by`` must define a total order. With ``within``, numbering and sums restart in each group. Without it,
    every row also gets the grand totals ``total_rows`` and ``total_<c>``. Running columns must not contain nulls.
    """
    df = checkpoint(df)
    if not _each_group_fits_one_task(df, within):
        return rank_range_partitioned(df, order_by, within, running)
    sum_inputs = _running_sum_inputs(running)
    if within:
        return df.withColumns(_running_sums(sum_inputs, within, order_by))
    totals = {
        name: F.sum(sum_inputs[source_col]).over(Window.partitionBy(_RANGE_COLUMN))
        for name, source_col in _grand_total_sources(running).items()
    }
    return (
        _as_single_partition(df)
        .withColumns(_running_sums(sum_inputs, [_RANGE_COLUMN], order_by) | totals)
        .drop(_RANGE_COLUMN)
    )


def rank_range_partitioned(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    within: Sequence[str] = (),
    running: Sequence[str] = (),
) -> DataFrame:
    """Rank like ``rank_rows``, but always range partition. Use for materialized data known to be large or wide."""
    # The checkpoint pins the sampled range bounds, so both reads below see the same partitions.
    partitioned = checkpoint(
        df.repartitionByRange(*within, *order_by).withColumn(
            _RANGE_COLUMN, spark_partition_id()
        )
    )
    sum_inputs = _running_sum_inputs(running)
    partition_cols = [*within, _RANGE_COLUMN]
    totals = {} if within else _grand_total_sources(running)

    group_window = Window.partitionBy(*within)
    offsets = (
        partitioned.groupBy(*partition_cols)
        .agg(*(F.sum(value).alias(name) for name, value in sum_inputs.items()))
        .select(
            struct(*partition_cols).alias("_piece"),
            *(
                F.sum(source_col).over(group_window).alias(name)
                for name, source_col in totals.items()
            ),
            *(
                (
                    F.sum(name).over(group_window.orderBy(_RANGE_COLUMN)) - col(name)
                ).alias(f"_earlier_{name}")
                for name in sum_inputs
            ),
        )
    )
    # Only one group can cross each partition boundary, so at most one row per partition is broadcast.
    offsets = broadcast(offsets.filter("_earlier_place > 0") if within else offsets)
    return (
        partitioned.withColumns(_running_sums(sum_inputs, partition_cols, order_by))
        .withColumn("_piece", struct(*partition_cols))
        .join(offsets, "_piece", "left")
        .withColumns(
            {name: col(name) + zeroifnull(f"_earlier_{name}") for name in sum_inputs}
        )
        .select(*df.columns, *sum_inputs, *totals)
    )


def with_ranks(df: DataFrame, *value_cols: str) -> DataFrame:
    """Add ``<v>_rank`` and ``<v>_dense_rank`` for each column ``v``: descending, nulls last, ties sharing a rank.

    Only the distinct values are sorted, so the number of tied rows does not matter.
    """
    df = checkpoint(df)
    if _each_group_fits_one_task(df):
        ranks = {
            f"{value_col}_{suffix}": rank_expr.over(
                Window.partitionBy(_RANGE_COLUMN).orderBy(desc(value_col))
            ).cast("bigint")
            for value_col in value_cols
            for suffix, rank_expr in (("rank", rank()), ("dense_rank", dense_rank()))
        }
        return _as_single_partition(df).withColumns(ranks).drop(_RANGE_COLUMN)

    ranked = df
    for value_col in value_cols:
        value_counts = df.groupBy(col(value_col).alias("_level")).agg(
            count("*").alias("ties")
        )
        ranks = rank_rows(value_counts, [desc("_level")], running=["ties"]).select(
            "_level",
            expr("running_ties - ties + 1").alias(f"{value_col}_rank"),
            col("place").alias(f"{value_col}_dense_rank"),
        )
        ranked = ranked.join(ranks, equal_null(value_col, "_level")).drop("_level")
    return ranked


def with_ntiles(
    df: DataFrame, key: str, num_tiles: int, **sort_orders: Sequence[str]
) -> DataFrame:
    """Add one ``ntile`` column with ``num_tiles`` equal-sized groups for each entry in ``sort_orders``.

    Each sort is ascending, with the unique ``key`` as tiebreaker. Only the sort columns are shuffled, to find
    the first row of each tile. Every row is then assigned a tile by comparison with those boundaries.
    """
    df = checkpoint(df)
    sort_orders = {name: [*order_by, key] for name, order_by in sort_orders.items()}
    row_count = df.count()
    if fits_one_task(df.sparkSession, row_count):
        ntiles = {
            name: ntile(num_tiles).over(
                Window.partitionBy(_RANGE_COLUMN).orderBy(*order_by)
            )
            for name, order_by in sort_orders.items()
        }
        return _as_single_partition(df).withColumns(ntiles).drop(_RANGE_COLUMN)

    tile_size, remainder = divmod(row_count, num_tiles)
    start_positions = [
        tile_index * tile_size + min(tile_index, remainder) + 1
        for tile_index in range(num_tiles)
    ]

    def find_boundaries(order_by: Sequence[str]) -> Column:
        return (
            _rows_at_positions(df.select(*order_by), start_positions)
            .agg(sort_array(collect_list(struct(*order_by))))
            .scalar()
        )

    def assign_tile(name: str) -> Column:
        sort_key = struct(*sort_orders[name])
        return first_match(
            {tile: sort_key >= get(name, tile - 1) for tile in range(num_tiles, 0, -1)}
        )

    boundaries = run_concurrently(
        df.sparkSession,
        *(partial(find_boundaries, order_by) for order_by in sort_orders.values()),
    )
    with_boundaries = df.withColumns(dict(zip(sort_orders, boundaries, strict=True)))
    return with_boundaries.withColumns(
        {name: assign_tile(name) for name in sort_orders}
    )


def _rows_at_positions(df: DataFrame, positions: Sequence[int]) -> DataFrame:
    """Return the rows at a few 1-based ``positions`` when sorted ascending by all columns.

    Generated ids are consecutive within each sorted partition, so the partition sizes map each position to an id.
    """
    numbered = checkpoint(
        df.orderBy(df.columns).withColumns(
            {_RANGE_COLUMN: spark_partition_id(), "_id": monotonically_increasing_id()}
        )
    )
    target_ids, offset = [], 0
    for _, first_id, size in sorted(
        numbered.groupBy(_RANGE_COLUMN).agg(F.min("_id"), count("*")).collect()
    ):
        target_ids += [
            first_id + position - offset - 1
            for position in positions
            if offset < position <= offset + size
        ]
        offset += size
    return numbered.filter(col("_id").isin(target_ids)).select(df.columns)


def _running_sum_inputs(running: Sequence[str]) -> dict[str, Column]:
    """Map each cumulative column name to the expression it sums."""
    return {"place": lit(1), **{f"running_{column}": col(column) for column in running}}


def _grand_total_sources(running: Sequence[str]) -> dict[str, str]:
    """Map each grand total to the cumulative column whose final value it equals."""
    return {
        "total_rows": "place",
        **{f"total_{column}": f"running_{column}" for column in running},
    }


def _running_sums(
    sum_inputs: dict[str, Column],
    partition_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
) -> dict[str, Column]:
    running_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return {
        name: F.sum(value).over(running_window) for name, value in sum_inputs.items()
    }


def _each_group_fits_one_task(df: DataFrame, within: Sequence[str] = ()) -> bool:
    if not within:
        return fits_one_task(df.sparkSession, df.count())
    max_group_size = df.groupBy(*within).count().agg(F.max("count")).first()[0]
    return fits_one_task(df.sparkSession, max_group_size or 0)


def _as_single_partition(df: DataFrame) -> DataFrame:
    return df.coalesce(1).withColumn(_RANGE_COLUMN, spark_partition_id())
