"""Publish the model to the Spark catalog, optimized for reporting and visible to other applications.

Parquet has no indexes, so performance depends on the physical layout. Both fact tables are bucketed by order ID.
This avoids a shuffle for their join and for per-order aggregations, which dominate the cost of every report.
"""

import re
import uuid
from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    when,
    zeroifnull,
)

from tallyhouse.functions.columns import sums
from tallyhouse.functions.money import round_metric
from tallyhouse.jobs.dashboards import alerts_view
from tallyhouse.jobs.sheet import refresh_customer_360
from tallyhouse.operators.amounts import AMOUNT_EXPRESSIONS
from tallyhouse.operators.patterns import union_by_name
from tallyhouse.plans.kpis import kpi_monthly_view
from tallyhouse.plans.model import WIDE_COLUMNS, calendar_dim, sales_wide
from tallyhouse.plans.rfm import rfm_scores
from tallyhouse.plans.sales import is_delivered
from tallyhouse.runtime import run_concurrently, shuffle_partitions, target_folder
from tallyhouse.sources import schema
from tallyhouse.sources.star import Source, Star
from tallyhouse.sources.tables import StoredTable

# Maps each bucketed table to its sort columns within a bucket.
_BUCKET_SORT_COLUMNS = {spec.name: spec.key for spec in (schema.ORDERS, schema.LINES)}

# Denormalized sales as a catalog view, which must be defined in SQL. It uses no extra storage.
_WIDE_VIEW = f"""
    SELECT {", ".join(WIDE_COLUMNS)}
    FROM (
        SELECT {", ".join(schema.LINES.columns)},
            {", ".join(f"try_cast({amount} AS decimal(14,2)) AS {name}" for name, amount in AMOUNT_EXPRESSIONS.items())}
        FROM {{fact_pedido_item}}
    )
    JOIN {{fact_pedido}} USING (pedido_id)
    JOIN {{dim_cliente}} USING (cliente_id)
    JOIN {{dim_calendario}} USING (fecha)
    JOIN (SELECT vendedor_id, nombre AS vendedor, zona AS zona_vendedor FROM {{dim_vendedor}}) USING (vendedor_id)
    JOIN (SELECT producto_id, nombre AS producto, categoria, subcategoria, marca FROM {{dim_producto}})
        USING (producto_id)
"""


def warehouse_publish(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    database: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Publish the star schema, calendar and dashboard tables to a catalog ``database``, and return their sizes.

    Each run writes a new release of external tables before repointing the unversioned views at them.
    ``sales_wide`` is a view over these tables, and ``Star.in_catalog`` opens the result. Choose ``buckets`` for about
    1 GB of order lines per bucket; the default is the session's number of shuffle partitions. If ``database`` is
    omitted, a new one is created for a trial run.
    """
    release_id = uuid.uuid4().hex[:12]
    _validate_database(database, target)
    star, target, database = (
        Star.open(spark, source),
        target_folder(spark, target),
        database or f"trial_{release_id}",
    )
    buckets = buckets or shuffle_partitions(spark)
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {{target}}", target=target
    )
    release_tables: dict[str, str] = {}

    def write_table(name: str, build_df: Callable[[], DataFrame]) -> None:
        release_tables[name] = f"`{database}`.{name}_{release_id}"
        _save_table(
            build_df(),
            release_tables[name],
            f"{target}/{name}_{release_id}",
            buckets,
            _BUCKET_SORT_COLUMNS.get(name),
        )

    run_concurrently(
        spark,
        *(
            partial(write_table, spec.name, partial(star.table, spec.name))
            for spec in schema.TABLES
        ),
    )
    bucketed_star = Star(spark, lambda name: spark.table(release_tables[name]))
    run_concurrently(
        spark,
        partial(
            write_table,
            schema.CALENDAR_TABLE,
            lambda: calendar_dim(spark, bucketed_star),
        ),
        partial(
            write_table,
            "kpi_monthly_view",
            lambda: kpi_monthly_view(spark, bucketed_star),
        ),
        partial(write_table, "rfm_scores", lambda: rfm_scores(spark, bucketed_star)),
        partial(
            write_table,
            schema.SHEET_TABLE,
            lambda: refresh_customer_360(spark, bucketed_star, target=target),
        ),
    )
    write_table("alerts_view", lambda: alerts_view(spark, bucketed_star, target=target))

    for name, table in release_tables.items():
        spark.sql(
            f"CREATE OR REPLACE VIEW `{database}`.{name} AS SELECT * FROM {table}"
        )
    spark.sql(
        f"CREATE OR REPLACE VIEW `{database}`.sales_wide AS {_WIDE_VIEW.format(**release_tables)}"
    )
    return union_by_name(
        _get_table_stats(spark.table(table), name)
        for name, table in release_tables.items()
    )


def sales_mart_publish(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    database: str | None = None,
    first_day: date = date.min,
    last_day: date = date.max,
) -> DataFrame:
    """Publish the calendar and month-partitioned denormalized sales, and return daily metrics for a date range.

    ``sales_wide`` and ``dim_calendario`` are available in ``global_temp`` to every session of the application. If
    ``database`` is set, they are also registered in the catalog. Filtering on ``anio_mes`` enables partition pruning.
    """
    _validate_database(database, target)
    star, target = Star.open(spark, source), target_folder(spark, target)
    sales, calendar = (
        StoredTable(spark, target, f"mart_{name}")
        for name in ("sales_wide", schema.CALENDAR_TABLE)
    )
    sales_df = sales_wide(spark, star, by_month=True).sortWithinPartitions(
        "anio_mes", "fecha"
    )
    run_concurrently(
        spark,
        lambda: sales.replace(sales_df, partition_by=["anio_mes"]),
        lambda: calendar.replace(calendar_dim(spark, star)),
    )
    for name, table, partition_cols in (
        ("sales_wide", sales, ["anio_mes"]),
        (schema.CALENDAR_TABLE, calendar, []),
    ):
        table.read().createOrReplaceGlobalTempView(name)
        if database:
            _register_external_table(table, partition_cols, database, name, target)
    return daily_figures(spark, database or "global_temp", first_day, last_day)


def daily_figures(
    spark: SparkSession, database: str, first_day: date, last_day: date
) -> DataFrame:
    """Return daily metrics for a date range, including days without sales, using only a published sales mart."""
    # Use ISO strings, because date.min and date.max do not convert correctly to date literals.
    date_bounds = first_day.isoformat(), last_day.isoformat()
    is_in_range = col("fecha").between(*date_bounds)
    month_bounds = (bound[: len("YYYY-MM")] for bound in date_bounds)
    measures = {"units": "cantidad", "revenue": "importe_neto", "margin": "margen"}
    metrics_df = (
        spark.table(f"`{database}`.sales_wide")
        .filter(is_in_range & col("anio_mes").between(*month_bounds))
        .groupBy("fecha", "cliente_id", "pedido_id", is_delivered().alias("delivered"))
        .agg(
            count("*").alias("line_count"),
            *(F.sum(column).alias(name) for name, column in measures.items()),
        )
        .withColumns(
            {
                name: when(col("delivered"), col(name))
                for name in ("cliente_id", *measures)
            }
        )
        .groupBy("fecha")
        .agg(
            *sums("line_count"),
            count_if("delivered").alias("orders"),
            count_distinct("cliente_id").alias("active_customers"),
            *sums(*measures),
        )
    )
    return (
        spark.table(f"`{database}`.{schema.CALENDAR_TABLE}")
        .filter(is_in_range)
        .select("fecha", "anio_mes", "dia_semana", "es_feriado")
        .join(metrics_df, "fecha", "left")
        .fillna(0)
        .withColumns({name: round_metric(name, 2) for name in ("revenue", "margin")})
    )


def _validate_database(database: str | None, target: str | None) -> None:
    if database and not (target and re.fullmatch(r"\w+", database)):
        raise ValueError(
            "A named database needs a plain identifier as its name and a lasting target folder."
        )


def _register_external_table(
    table: StoredTable, partition_cols: list[str], database: str, name: str, target: str
) -> None:
    """Register the table's folder as a new external table, and point the view ``name`` at it."""
    df = table.read()
    release_table = f"`{database}`.{name}_{uuid.uuid4().hex[:12]}"
    spark = df.sparkSession
    partition_clause = (
        f"PARTITIONED BY ({', '.join(partition_cols)})" if partition_cols else ""
    )
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {{target}}", target=target
    )
    ddl = f"CREATE TABLE {release_table} ({df.schema.toDDL()}) USING parquet {partition_clause}"
    spark.sql(f"{ddl} LOCATION {{folder}}", folder=table.folders[0])
    if partition_cols:
        spark.catalog.recoverPartitions(release_table)
    spark.sql(
        f"CREATE OR REPLACE VIEW `{database}`.{name} AS SELECT {', '.join(df.columns)} FROM {release_table}"
    )


def _save_table(
    df: DataFrame,
    table: str,
    path: str,
    buckets: int,
    sort_cols: tuple[str, ...] | None,
) -> None:
    writer = df.write
    if sort_cols:
        # Repartition to one task per bucket; otherwise every task would write a file to every bucket.
        writer = (
            df.repartition(buckets, "pedido_id")
            .write.bucketBy(buckets, "pedido_id")
            .sortBy(*sort_cols)
        )
    writer.saveAsTable(table, format="parquet", path=path)
    df.sparkSession.sql(f"ANALYZE TABLE {table} COMPUTE STATISTICS")


def _get_table_stats(df: DataFrame, name: str) -> DataFrame:
    file_stats = df.groupBy("_metadata.file_path", "_metadata.file_size").count()
    return file_stats.agg(
        lit(name).alias("table_name"),
        zeroifnull(F.sum("count")).alias("row_count"),
        count("*").alias("files"),
        zeroifnull(F.sum("file_size")).alias("size_bytes"),
    )
