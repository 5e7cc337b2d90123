"""Exact order statistics per group, computed by selection instead of a full sort."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, log1p, signum, when

from tallyhouse.runtime import broadcast_if_small, checkpoint_to_parquet

# Bins per natural-log unit: each bin has a relative width of 0.4%, and 23,000 bins cover all longs.
_BIN_DENSITY = 256


def values_at_positions(
    df: DataFrame, group_col: str, value_col: str, **positions: Column
) -> DataFrame:
    """Return one row per group, with its size ``n`` and the values at the given positions in ascending order.

    Each position is a 1-based expression over the column ``n``. ``value_col`` must be an integer column; neither it
    nor ``group_col`` may contain nulls. A histogram over narrow logarithmic bins locates the bin containing each
    position, and only the distinct values in those bins are sorted.
    """
    binned = checkpoint_to_parquet(df.select(group_col, value_col)).withColumn(
        "bin", floor(signum(value_col) * log1p(F.abs(value_col)) * _BIN_DENSITY)
    )
    rows_below = col("below")
    bin_size = col("size")
    group_window = Window.partitionBy(group_col)
    target_bins = (
        binned.groupBy(group_col, "bin")
        .agg(count("*").alias("size"))
        .withColumns(
            {
                "below": F.sum(bin_size).over(group_window.orderBy("bin")) - bin_size,
                "n": F.sum(bin_size).over(group_window),
            }
        )
        .filter(
            reduce(
                operator.or_,
                (
                    position.between(rows_below + 1, rows_below + bin_size)
                    for position in positions.values()
                ),
            )
        )
    )
    return (
        binned.join(broadcast_if_small(target_bins), [group_col, "bin"])
        .groupBy(group_col, "n", "below", value_col)
        .agg(count("*").alias("ties"))
        .withColumn(
            "reached",
            rows_below
            + F.sum("ties").over(
                Window.partitionBy(group_col, "below").orderBy(value_col)
            ),
        )
        .groupBy(group_col, "n")
        .agg(
            *(
                F.min(when(col("reached") >= position, col(value_col))).alias(name)
                for name, position in positions.items()
            )
        )
    )
