"""Test data factories. Each row factory supplies defaults for the columns that a test does not set."""

from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallyhouse.sources import schema

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "smallint": pa.int16(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ltz": pa.timestamp("us", "UTC"),
    "decimal(12,2)": pa.decimal128(12, 2),
    "decimal(4,3)": pa.decimal128(4, 3),
}
_COLUMNS = {spec.name: spec.columns for spec in (*schema.TABLES, *schema.FEEDS)}


def seller(vendedor_id, **columns) -> dict:
    defaults = {
        "nombre": f"Vendedor {vendedor_id}",
        "zona": "Norte",
        "fecha_ingreso": "2020-01-01",
    }
    return {"vendedor_id": vendedor_id, **defaults, **columns}


def product(producto_id, **columns) -> dict:
    names = {
        "nombre": f"Producto {producto_id}",
        "categoria": "Despensa",
        "subcategoria": "Secos",
        "marca": "Una",
    }
    return {
        "producto_id": producto_id,
        **names,
        "unidad_bulto": 6,
        "costo_unitario": 7,
        "precio_lista": 11,
        **columns,
    }


def customer(cliente_id, **columns) -> dict:
    defaults = {
        "razon_social": f"Comercio {cliente_id}",
        "canal": "Kiosco",
        "zona": "Norte",
        "localidad": "Pueblo",
    }
    return {
        "cliente_id": cliente_id,
        **defaults,
        "fecha_alta": "2024-01-01",
        "limite_credito": 1000,
        **columns,
    }


def order(pedido_id, fecha="2025-03-03", cliente_id=1, **columns) -> dict:
    defaults = {"vendedor_id": 1, "canal_venta": "Web", "estado": "entregado"}
    return {
        "pedido_id": pedido_id,
        "fecha": fecha,
        "cliente_id": cliente_id,
        **defaults,
        **columns,
    }


def line(pedido_id, linea=1, producto_id=1, **columns) -> dict:
    defaults = {
        "cantidad": 1,
        "precio_unitario": 10,
        "descuento_pct": 0,
        "costo_unitario": 6,
    }
    return {
        "pedido_id": pedido_id,
        "linea": linea,
        "producto_id": producto_id,
        **defaults,
        **columns,
    }


def message(mensaje_id: int, offset_minutes: int, row: dict, **columns) -> dict:
    """Build a CDC message for ``row``, timestamped ``offset_minutes`` after 2026-08-01 00:00 UTC."""
    event_time = datetime(2026, 8, 1, tzinfo=UTC) + timedelta(minutes=offset_minutes)
    return {"mensaje_id": mensaje_id, "registrado_en": event_time, **row, **columns}


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    """Write rows of ``table`` to a single Parquet file. Dates and decimals may be passed as strings."""
    columns = {
        column: pa.array(
            [_coerce_value(row.get(column), data_type) for row in rows],
            _ARROW_TYPES[data_type],
        )
        for column, data_type in _COLUMNS[table].items()
    }
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all source tables to ``folder`` and return its path. Omitted tables are written empty."""
    for table in _COLUMNS:
        write_rows(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


def _coerce_value(value, data_type: str):
    if value is not None and data_type.startswith("decimal"):
        return Decimal(str(value))
    return (
        date.fromisoformat(value)
        if data_type == "date" and isinstance(value, str)
        else value
    )
