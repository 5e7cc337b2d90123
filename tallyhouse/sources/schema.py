"""Schemas and constraints for the five star schema tables and three change data capture (CDC) feeds.

Files enforce none of the constraints. The data quality checks, the full load and the feeds all use these definitions.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col, lit

# The allowed values of the three code columns.
SHOP_TYPES = (
    "Kiosco",
    "Almacén",
    "Autoservicio",
    "Minimercado",
    "Supermercado",
    "Distribuidor",
)
ORDER_CHANNELS = ("Preventa", "WhatsApp", "Mostrador", "Web")
ORDER_STATES = ("entregado", "cancelado", "pendiente")

# The inclusive range of valid order dates.
Period = tuple[date, date]
CALENDAR_PERIOD: Period = (date(2024, 9, 1), date(2026, 8, 31))

# The two tables that are derived rather than read from the source.
CALENDAR_TABLE = "dim_calendario"
SHEET_TABLE = "mv_ficha_cliente"


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table's schema and constraints.

    ``parents`` maps each foreign key column to the referenced table, where the column has the same name.
    ``defaults`` holds the values that replace nulls in change messages.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...]
    optional: tuple[str, ...] = ()
    codes: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    parents: Mapping[str, str] = field(default_factory=dict)
    defaults: Mapping[str, int] = field(default_factory=dict)

    @property
    def required(self) -> list[str]:
        """The non-nullable columns."""
        return [column for column in self.columns if column not in self.optional]


@dataclass(frozen=True, eq=False)
class FeedSpec:
    """A CDC feed in which each message contains the full new row for ``target``.

    A feed with ``deletions`` has the delete flag ``borrado``. ``max_lengths`` limits incoming strings, in code points.
    """

    name: str
    target: TableSpec
    deletions: bool = False
    max_lengths: Mapping[str, int] = field(default_factory=dict)

    @property
    def columns(self) -> dict[str, str]:
        """The message id, timestamp and optional delete flag, followed by the target table's columns."""
        delete_flag = {"borrado": "boolean"} if self.deletions else {}
        return {
            "mensaje_id": "bigint",
            "registrado_en": "timestamp_ltz",
            **delete_flag,
            **self.target.columns,
        }

    def is_deletion(self) -> Column:
        """Return a null-safe predicate that is true for delete messages."""
        return col("borrado").eqNullSafe(True) if self.deletions else lit(False)


SELLERS = TableSpec(
    "dim_vendedor",
    {
        "vendedor_id": "bigint",
        "nombre": "string",
        "zona": "string",
        "fecha_ingreso": "date",
    },
    key=("vendedor_id",),
)
PRODUCTS = TableSpec(
    "dim_producto",
    {
        "producto_id": "bigint",
        "nombre": "string",
        "categoria": "string",
        "subcategoria": "string",
        "marca": "string",
        "unidad_bulto": "smallint",
        "costo_unitario": "decimal(12,2)",
        "precio_lista": "decimal(12,2)",
    },
    key=("producto_id",),
)
CUSTOMERS = TableSpec(
    "dim_cliente",
    {
        "cliente_id": "bigint",
        "razon_social": "string",
        "canal": "string",
        "zona": "string",
        "localidad": "string",
        "fecha_alta": "date",
        "limite_credito": "decimal(12,2)",
    },
    key=("cliente_id",),
    optional=("zona",),
    codes={"canal": SHOP_TYPES},
    defaults={"limite_credito": 0},
)
ORDERS = TableSpec(
    "fact_pedido",
    {
        "pedido_id": "bigint",
        "fecha": "date",
        "cliente_id": "bigint",
        "vendedor_id": "bigint",
        "canal_venta": "string",
        "estado": "string",
    },
    key=("pedido_id",),
    codes={"canal_venta": ORDER_CHANNELS, "estado": ORDER_STATES},
    parents={
        "fecha": CALENDAR_TABLE,
        "vendedor_id": SELLERS.name,
        "cliente_id": CUSTOMERS.name,
    },
)
LINES = TableSpec(
    "fact_pedido_item",
    {
        "pedido_id": "bigint",
        "linea": "smallint",
        "producto_id": "bigint",
        "cantidad": "int",
        "precio_unitario": "decimal(12,2)",
        "descuento_pct": "decimal(4,3)",
        "costo_unitario": "decimal(12,2)",
    },
    key=("pedido_id", "linea"),
    parents={"producto_id": PRODUCTS.name, "pedido_id": ORDERS.name},
    defaults={"descuento_pct": 0},
)

CUSTOMER_FEED = FeedSpec(
    "stg_cliente",
    CUSTOMERS,
    max_lengths={"razon_social": 120, "zona": 40, "localidad": 60},
)
ORDER_FEED = FeedSpec("stg_pedido", ORDERS, deletions=True)
LINE_FEED = FeedSpec("stg_pedido_item", LINES)

# The column that records each row's merge outcome: kept, updated or inserted.
OUTCOME = "outcome"

# Ordering columns for messages with the same key. The latest message takes precedence.
MESSAGE_ORDER = ("registrado_en", "mensaje_id")

TABLES = (SELLERS, PRODUCTS, CUSTOMERS, ORDERS, LINES)
FEEDS = (CUSTOMER_FEED, ORDER_FEED, LINE_FEED)
SCHEMAS = {
    spec.name: ", ".join(f"{column} {dtype}" for column, dtype in spec.columns.items())
    for spec in (*TABLES, *FEEDS)
}
