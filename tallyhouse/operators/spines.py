"""Row generators: date spines and numbered copies of rows."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, explode, least, lit, sequence

from tallyhouse.runtime import spread


def day_spine(spark: SparkSession, start_date: date, end_date: date) -> DataFrame:
    """Return one row per date (``fecha``) from ``start_date`` to ``end_date``, inclusive."""
    offsets = spark.range((end_date - start_date).days + 1, numPartitions=1)
    return offsets.select(
        date_add(lit(start_date), col("id").cast("int")).alias("fecha")
    )


def replicate_rows(
    df: DataFrame,
    keys: Sequence[str],
    count_col: str,
    index_col: str,
    chunk: int = 10_000,
) -> DataFrame:
    """Repeat each row ``count_col`` times, numbering the copies from 1 in the new column ``index_col``.

    Rows are first split into chunks that are spread across all tasks, so one row can have any number of copies.
    """
    num_copies = col(count_col).cast("bigint")
    chunk_start = col("_first")
    chunks = df.filter(num_copies > 0).withColumn(
        "_first", explode(sequence(lit(1), num_copies, lit(chunk)))
    )
    copy_indices = sequence(chunk_start, least(chunk_start + (chunk - 1), num_copies))
    return (
        spread(chunks, *keys, chunk_start)
        .withColumn(index_col, explode(copy_indices))
        .drop("_first")
    )
