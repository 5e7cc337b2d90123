"""Build the stored star schema from raw tables, enforcing constraints that the files do not."""

from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from tallyhouse.functions.dates import calendar_attributes
from tallyhouse.jobs.dashboards import semantic_layer_publish
from tallyhouse.operators.amounts import amount_rules, with_amounts
from tallyhouse.operators.bitmaps import ParentKeys, has_duplicate_keys
from tallyhouse.operators.constraints import validate_rows, find_duplicate_keys
from tallyhouse.operators.patterns import union_by_name
from tallyhouse.operators.spines import day_spine
from tallyhouse.plans.model import sales_wide
from tallyhouse.runtime import run_concurrently, target_folder
from tallyhouse.sources import schema
from tallyhouse.sources.schema import Period, TableSpec
from tallyhouse.sources.star import Source, Star
from tallyhouse.sources.tables import StoredTable

# Sort files by the columns that reports filter on, so row-group statistics allow data skipping.
_FILE_SORT_COLUMNS = {schema.ORDERS.name: ("fecha", "estado", "canal_venta")}

# Parent tables that grow with the facts. Their keys are packed into bitmaps to avoid shuffling the child tables.
_LARGE_PARENTS = (schema.CUSTOMERS.name, schema.ORDERS.name)


def star_full_load(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    period: Period = schema.CALENDAR_PERIOD
) -> DataFrame:
    """Run a full load of the model and return the loaded and rejected row counts per table.

    Parent tables load before child tables, so rejecting a customer also quarantines its orders and their lines.
    Orders are partitioned by month; lines are stored with their amounts and partitioned by order id range. The job
    also writes the customer sheet and creates the sales, KPI and alert views over the loaded tables. Open the result
    with ``Star.stored``.
    """
    raw, target = Star.open(spark, source), target_folder(spark, target)
    loaded = Star.stored(spark, target)
    get_partitioning = cache(raw.partitioning)
    load_calendar = partial(_write_calendar, spark, target, period)

    @cache
    def has_duplicates(spec: TableSpec) -> bool:
        return has_duplicate_keys(raw.table(spec.name), spec.key)

    def load_table(spec: TableSpec) -> None:
        validated = _validate_rows(
            raw.table(spec.name), spec, loaded, has_duplicates(spec)
        )
        table = StoredTable(spark, target, spec.name)
        table.replace_checked(
            validated,
            partitioning=get_partitioning(spec),
            sort_by=_FILE_SORT_COLUMNS.get(spec.name, ()),
        )

    def load_dimensions_and_orders() -> None:
        dimensions = (schema.SELLERS, schema.PRODUCTS, schema.CUSTOMERS)
        run_concurrently(
            spark,
            load_calendar,
            partial(has_duplicates, schema.ORDERS),
            *(partial(load_table, d) for d in dimensions)
        )
        load_table(schema.ORDERS)

    line_prefetch_tasks = (
        partial(func, schema.LINES) for func in (has_duplicates, get_partitioning)
    )
    run_concurrently(spark, load_dimensions_and_orders, *line_prefetch_tasks)
    load_table(schema.LINES)
    run_concurrently(
        spark,
        lambda: semantic_layer_publish(spark, loaded, target=target),
        lambda: sales_wide(spark, loaded),
    )
    return _count_stored_rows(spark, target)


def extend_calendar(spark: SparkSession, target: str, period: Period) -> None:
    """Extend the stored calendar if needed to cover ``period``, the date range in which orders are accepted."""
    min_date, max_date = (
        StoredTable(spark, target, schema.CALENDAR_TABLE)
        .read()
        .agg(F.min("fecha"), F.max("fecha"))
        .first()
    )
    if period[0] < min_date or period[1] > max_date:
        _write_calendar(
            spark, target, (min(min_date, period[0]), max(max_date, period[1]))
        )


def _write_calendar(spark: SparkSession, target: str, period: Period) -> None:
    days = day_spine(spark, *period).withColumns(calendar_attributes("fecha"))
    StoredTable(spark, target, schema.CALENDAR_TABLE).replace(days)


def _validate_rows(
    df: DataFrame, spec: TableSpec, loaded: Star, has_duplicates: bool
) -> DataFrame:
    """Tag each row with the rule it violates, if any.

    All rows with a duplicate key are rejected, as there is no way to tell which is correct. Uniqueness is checked
    separately on the key columns alone, to avoid a full shuffle of a table without duplicates.
    """
    rules = {}
    if spec is schema.LINES:
        df, rules = with_amounts(df), amount_rules()
    if has_duplicates:
        df = df.join(find_duplicate_keys(df, spec.key), list(spec.key), "left")
        rules["key is repeated"] = col("copies") > 1
    parents = {}
    for column, parent in spec.parents.items():
        keys = loaded.table(parent).select(column)
        parents[parent] = ParentKeys(keys, column) if parent in _LARGE_PARENTS else keys
    return validate_rows(df, spec, parents, extra_rules=rules).drop("copies")


def _count_stored_rows(spark: SparkSession, target: str) -> DataFrame:
    def count_rows(name: str) -> DataFrame:
        table = StoredTable(spark, target, name)
        is_rejected = col("rejected")
        flags = (
            table.read()
            .select(lit(False).alias("rejected"))
            .union(table.quarantined().select(lit(True)))
        )
        return flags.agg(
            lit(name).alias("table_name"),
            count_if(~is_rejected).alias("rows_loaded"),
            count_if(is_rejected).alias("rows_rejected"),
        )

    table_names = (
        schema.CALENDAR_TABLE,
        *(spec.name for spec in schema.TABLES),
        schema.SHEET_TABLE,
    )
    return union_by_name(map(count_rows, table_names))
