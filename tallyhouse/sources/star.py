"""Storage-independent access to the star schema as a set of DataFrames."""

import os
import threading
from collections.abc import Callable, Container, Hashable, Mapping
from datetime import date
from functools import cache, wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.runtime import checkpoint_to_parquet
from tallyhouse.sources import schema
from tallyhouse.sources.tables import Partitioning, StoredTable

_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][XXX]"

# Reader and writer options by file format. Text formats fail on a malformed row instead of reading it as nulls.
# CSV preserves whitespace and distinguishes empty strings from null, which is written as \N.
FILE_FORMATS = {
    "parquet": {},
    "orc": {},
    "json": {"mode": "FAILFAST", "timestampFormat": _TIMESTAMP_FORMAT},
    "csv": {
        "mode": "FAILFAST",
        "timestampFormat": _TIMESTAMP_FORMAT,
        "header": "true",
        "enforceSchema": "false",
        "escape": '"',
        "nullValue": r"\N",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}


class Star:
    """The star schema's tables, each loaded lazily by ``open_table(name)``.

    The class methods cover common sources. Use ``Star(spark, frames.get)`` to wrap any dict of DataFrames.
    ``stored_table(name)`` returns the backing stored table, if any, which allows partition pruning.
    If ``bucketed`` is set, lines are not repartitioned before they are grouped by order.
    """

    def __init__(
        self,
        spark: SparkSession,
        open_table: Callable[[str], DataFrame],
        stored_table: Callable[[str], StoredTable | None] = lambda name: None,
        *,
        sharing: bool = False,
        bucketed: bool = False,
    ):
        self.spark = spark
        self.table = cache(open_table)
        self.stored_table = stored_table
        self.is_sharing = sharing
        self.is_bucketed = bucketed
        self._results: dict[tuple, DataFrame] = {}
        self._locks: dict[tuple, threading.Lock] = {}

    @classmethod
    def open(
        cls, spark: SparkSession, source: "Source", file_format: str = "parquet"
    ) -> "Star":
        """Open the tables at ``<source>/<table>.<file_format>``, or return ``source`` if it is already a ``Star``."""
        if isinstance(source, Star):
            return source
        options = FILE_FORMATS[file_format]

        def read_table(name: str) -> DataFrame:
            path = f"{source}/{name}.{file_format}"
            return spark.read.load(
                path, format=file_format, schema=schema.SCHEMAS[name], **options
            )

        return cls(spark, read_table)

    @classmethod
    def stored(cls, spark: SparkSession, folder: str) -> "Star":
        """Open the tables that a full load wrote to ``folder``, including changes merged from feeds since then."""
        stored_table = cache(lambda name: StoredTable(spark, folder, name))
        return cls(spark, lambda name: stored_table(name).read(), stored_table)

    @classmethod
    def in_catalog(cls, spark: SparkSession, database: str) -> "Star":
        """Open the tables or views in a ``database`` of the session's catalog."""
        return cls(spark, lambda name: spark.table(f"{database}.{name}"), bucketed=True)

    @property
    def sellers(self) -> DataFrame:
        return self.table(schema.SELLERS.name)

    @property
    def products(self) -> DataFrame:
        return self.table(schema.PRODUCTS.name)

    @property
    def customers(self) -> DataFrame:
        return self.table(schema.CUSTOMERS.name)

    @property
    def orders(self) -> DataFrame:
        return self.table(schema.ORDERS.name)

    @property
    def lines(self) -> DataFrame:
        return self.table(schema.LINES.name)

    def orders_between(self, start_date: date, end_date: date) -> DataFrame:
        """Return the orders in an inclusive date range, pruning month partitions for stored tables."""
        if stored_orders := self.stored_table(schema.ORDERS.name):
            return stored_orders.read_between("fecha", start_date, end_date)
        return self.orders.filter(col("fecha").between(start_date, end_date))

    def partitioning(self, spec: schema.TableSpec) -> Partitioning | None:
        """Return a table's partitioning: by month for orders, and by order id range for lines, which have no date."""
        if spec is schema.LINES:
            return Partitioning.by_id_range(self.lines, "pedido_id")
        return Partitioning("fecha") if spec is schema.ORDERS else None

    def with_tables(self, tables: Mapping[str, DataFrame]) -> "Star":
        """Return a new ``Star`` with the given tables overridden."""
        return self._mixed_with(Star(self.spark, tables.get), tables)

    def with_feeds(self, source: "Source") -> "Star":
        """Return a new ``Star`` that reads its CDC feeds from another ``source``, such as a landing directory."""
        return self._mixed_with(
            Star.open(self.spark, source), {feed.name for feed in schema.FEEDS}
        )

    def sharing(self) -> "Star":
        """Return a ``Star`` for multi-report runs that computes each ``@shared`` result only once."""
        if self.is_sharing:
            return self
        return Star(
            self.spark,
            self.table,
            self.stored_table,
            sharing=True,
            bucketed=self.is_bucketed,
        )

    def result_of(self, build: Callable[..., DataFrame], *args: Hashable) -> DataFrame:
        """Return ``build(self, *args)``: lazy by default, but checkpointed and memoized when sharing is enabled."""
        if not self.is_sharing:
            return build(self, *args)
        cache_key = (build, *args)
        with self._locks.setdefault(cache_key, threading.Lock()):
            if cache_key not in self._results:
                self._results[cache_key] = checkpoint_to_parquet(
                    build(self, *args), compact=True
                )
            return self._results[cache_key]

    def _mixed_with(self, other: "Star", table_names: Container[str]) -> "Star":
        def resolve_source(name: str) -> Star:
            return other if name in table_names else self

        return Star(
            self.spark,
            lambda name: resolve_source(name).table(name),
            lambda name: resolve_source(name).stored_table(name),
            bucketed=resolve_source(schema.LINES.name).is_bucketed,
        )


Source = str | os.PathLike | Star


def shared(build: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Mark an intermediate result for reuse across reports when sharing is enabled."""

    @wraps(build)
    def wrapper(star: Star, *args: Hashable) -> DataFrame:
        return star.result_of(build, *args)

    return wrapper
