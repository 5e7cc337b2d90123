"""Core data model: line amounts, the date dimension, the denormalized sales view and table row counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    explode,
    inline,
    last_day,
    sequence,
    struct,
)

from tallyhouse.functions.dates import HOLIDAYS, calendar_attributes, month_start
from tallyhouse.operators.amounts import with_amounts
from tallyhouse.operators.bitmaps import PackedKeys
from tallyhouse.operators.patterns import cross_join_summaries, union_by_name
from tallyhouse.runtime import broadcast_if_small, task_count
from tallyhouse.sources.schema import LINES
from tallyhouse.sources.star import Source, Star

WIDE_COLUMNS = """
    pedido_id linea fecha anio mes nombre_mes anio_mes trimestre dia_semana nombre_dia es_fin_semana
    cliente_id razon_social canal localidad zona vendedor_id vendedor zona_vendedor canal_venta estado
    producto_id producto categoria subcategoria marca
    cantidad precio_unitario descuento_pct importe_bruto importe_neto margen
""".split()


def line_measures(spark: SparkSession, source: Source) -> DataFrame:
    """Derive gross, net and margin for each order line, so amounts stay consistent with quantity and price."""
    return with_amounts(Star.open(spark, source).lines)


def calendar_dim(
    spark: SparkSession, source: Source, *, holidays: Sequence[str] = HOLIDAYS
) -> DataFrame:
    """Build a date dimension for the full months spanned by the orders, so reports can show days with no activity."""
    date_range = sequence(month_start(F.min("fecha")), last_day(F.max("fecha")))
    days = Star.open(spark, source).orders.select(explode(date_range).alias("fecha"))
    return days.withColumns(calendar_attributes("fecha", holidays))


def sales_wide(
    spark: SparkSession, source: Source, *, by_month: bool = False
) -> DataFrame:
    """Denormalize order lines with their order, dimensions and amounts, and register the ``sales_wide`` temp view.

    All order statuses are included, so revenue queries must filter on ``estado``. With ``by_month``, rows are
    range-partitioned by month and order, so each task of a month-partitioned write holds a bounded range of orders.
    Repartitioning happens before the rows are denormalized.
    """
    star = Star.open(spark, source)
    sellers = star.sellers.selectExpr(
        "vendedor_id", "nombre AS vendedor", "zona AS zona_vendedor"
    )
    products = star.products.selectExpr(
        "producto_id", "nombre AS producto", "categoria", "subcategoria", "marca"
    )
    # Join customers to the headers, which have fewer rows than the lines. Add other text columns after the shuffle.
    headers = star.orders.join(star.customers, "cliente_id")
    if by_month:
        lines = _lines_by_month(star, headers)
        sellers, products = (
            broadcast_if_small(dim, dim.count()) for dim in (sellers, products)
        )
    else:
        lines = star.lines.join(headers.hint("merge"), "pedido_id")
    wide = (
        lines.join(sellers, "vendedor_id")
        .join(products, "producto_id")
        .withColumns(calendar_attributes("fecha"))
        .transform(with_amounts)
        .select(WIDE_COLUMNS)
    )
    wide.createOrReplaceTempView("sales_wide")
    return wide


def row_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the row counts of the four main tables in one row, as a post-load sanity check."""
    star = Star.open(spark, source)
    return cross_join_summaries(
        star.customers.agg(count("*").alias("customer_count")),
        star.products.agg(count("*").alias("product_count")),
        star.orders.agg(count("*").alias("order_count")),
        star.lines.agg(count("*").alias("line_count")),
    )


def _lines_by_month(star: Star, headers: DataFrame) -> DataFrame:
    """Join lines to their ``headers``, range-partitioned by month and order. An order has at most 2**16 lines.

    Before the shuffle, lines look up only their month, using a bitmap of order keys. A single shuffle then both
    partitions the lines and co-locates them with their headers.
    """
    key = ["month", "pedido_id"]
    month = month_start("fecha").alias("month")
    lines = PackedKeys(
        star.orders.select("pedido_id", month).distinct(), "pedido_id"
    ).join(star.lines)
    line, header = (
        struct(*(name for name in table.columns if name not in key))
        for table in (LINES, headers)
    )
    return (
        union_by_name(
            [
                lines.select(*key, line.alias("line")),
                headers.select(month, "pedido_id", header.alias("header")),
            ]
        )
        .repartitionByRange(task_count(star.spark, star.lines.count()), *key)
        .groupBy(*key)
        .agg(
            collect_list("header").alias("headers"), collect_list("line").alias("lines")
        )
        .select("pedido_id", "lines", inline("headers"))
        .select(*headers.columns, inline("lines"))
    )
