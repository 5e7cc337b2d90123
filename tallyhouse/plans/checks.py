"""Data quality checks that validate stored rows and incoming messages before any changes are applied."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from tallyhouse.functions.text import normalize_code
from tallyhouse.operators.bitmaps import ChangedKeys
from tallyhouse.operators.constraints import flag_existing_keys
from tallyhouse.operators.patterns import union_by_name, with_match_flag
from tallyhouse.operators.spines import day_spine
from tallyhouse.runtime import checkpoint
from tallyhouse.sources import schema
from tallyhouse.sources.schema import FeedSpec, Period, TableSpec
from tallyhouse.sources.star import Source, Star

# Maps each stored table and incoming feed to the spec that declares its constraints.
_SPECS_BY_TABLE: dict[str, TableSpec] = {
    **{spec.name: spec for spec in schema.TABLES},
    **{feed.name: feed.target for feed in schema.FEEDS},
}


def check_not_null(spark: SparkSession, source: Source) -> DataFrame:
    """Count nulls in each required column of the incoming messages. Deletes only require their key columns."""
    star = Star.open(spark, source)

    def count_nulls(feed: FeedSpec, column: str) -> Column:
        is_required = lit(True) if column in feed.target.key else ~feed.is_deletion()
        return struct(
            *_label_columns(feed.name, column),
            count_if(is_required).alias("rows_checked"),
            count_if(is_required & isnull(column)).alias("null_rows"),
        )

    return union_by_name(
        star.table(feed.name).select(
            inline(
                array(*(count_nulls(feed, column) for column in feed.target.required))
            )
        )
        for feed in schema.FEEDS
    )


def check_domain(spark: SparkSession, source: Source) -> DataFrame:
    """Count stored and incoming codes outside their column's allowed values, ignoring case and accents."""
    star = Star.open(spark, source)
    invalid_values = union_by_name(
        star.table(table)
        .filter(isnotnull(column) & normalize_code(column, allowed_codes).isNull())
        .select(*_label_columns(table, column), col(column).alias("bad_value"))
        for table, spec in _SPECS_BY_TABLE.items()
        for column, allowed_codes in spec.codes.items()
    )
    return invalid_values.groupBy("table_name", "column_name", "bad_value").agg(
        count("*").alias("row_count")
    )


def check_unique(spark: SparkSession, source: Source) -> DataFrame:
    """Find primary keys that would be duplicated if the incoming messages were appended to their target tables."""
    star = Star.open(spark, source)

    def summarize_keys(feed: FeedSpec) -> DataFrame:
        key = list(feed.target.key)
        incoming = checkpoint(
            star.table(feed.name)
            .filter(~feed.is_deletion())
            .dropna(subset=key)
            .groupBy(*key)
            .agg(
                count("*").alias("row_count"),
                count_distinct("mensaje_id").alias("messages"),
            )
        )
        existing = ChangedKeys(incoming.select(key), key[0], incoming.count()).matching(
            star.table(feed.target.name)
        )
        return flag_existing_keys(incoming, existing, key).select(
            lit(feed.name).alias("table_name"),
            col(key[0]).alias("key_id"),
            "linea" if "linea" in key else lit(0).cast("smallint").alias("linea"),
            "row_count",
            "messages",
            "already_stored",
        )

    return union_by_name(map(summarize_keys, schema.FEEDS)).filter(
        "row_count > 1 OR already_stored"
    )


def check_fk(
    spark: SparkSession, source: Source, *, period: Period = schema.CALENDAR_PERIOD
) -> DataFrame:
    """Count stored and incoming rows that violate each foreign key. Incoming lines may reference incoming orders.

    Only distinct foreign key values are joined to the parent table, so hot keys cannot skew the join.
    """
    star = Star.open(spark, source).with_tables(
        {schema.CALENDAR_TABLE: day_spine(spark, *period)}
    )

    def count_orphans(table: str, column: str, parent: str) -> DataFrame:
        values = (
            star.table(table)
            .filter(isnotnull(column))
            .groupBy(column)
            .agg(count("*").alias("uses"))
        )
        values = with_match_flag(values, star.table(parent), column, "stored")
        is_orphan = ~col("stored")
        if (table, parent) == (schema.LINE_FEED.name, schema.ORDERS.name):
            incoming = star.table(schema.ORDER_FEED.name).select(column).distinct()
            values = with_match_flag(values, incoming, column, "announced")
            is_orphan = is_orphan & ~col("announced")
        return values.agg(
            *_label_columns(table, column),
            zeroifnull(F.sum("uses")).alias("rows_checked"),
            zeroifnull(F.sum(when(is_orphan, col("uses")))).alias("orphan_rows"),
            count_if(is_orphan).alias("missing_values"),
        )

    return union_by_name(
        count_orphans(table, column, parent)
        for table, spec in _SPECS_BY_TABLE.items()
        for column, parent in spec.parents.items()
    )


def _label_columns(table: str, column: str) -> list[Column]:
    return [lit(table).alias("table_name"), lit(column).alias("column_name")]
