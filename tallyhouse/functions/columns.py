"""General helpers for building column expressions."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    lit,
    map_from_arrays,
    nullifzero,
    try_element_at,
    when,
)

ColumnOrName = Column | str
Operand = Column | str | int
Label = str | int | None


def as_column(value: Operand) -> Column:
    """Convert ``value`` to a Column, treating strings as column names and numbers as literals."""
    return col(value) if isinstance(value, str) else lit(value)


def alias_columns(columns: Mapping[str, ColumnOrName]) -> list[Column]:
    """Alias each column to its key in the mapping."""
    return [as_column(column).alias(name) for name, column in columns.items()]


def sums(*names: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the same name."""
    return [F.sum(name).alias(name) for name in names]


def to_exact_decimal(number: float) -> Decimal:
    """Convert a float to a Decimal via its string form, so 0.09 is exactly 0.09 rather than the nearest double."""
    return Decimal(str(number))


def integer_divide(dividend: Operand, divisor: Operand) -> Column:
    """Return the integer quotient, truncated towards zero, or null if the divisor is zero."""
    return call_function("div", as_column(dividend), nullifzero(as_column(divisor)))


def first_match(conditions: Mapping[Label, Column], otherwise: Label = None) -> Column:
    """Return the first label whose condition is true, or ``otherwise``."""
    (label, condition), *remaining = conditions.items()
    case_expr = when(condition, label)
    for label, condition in remaining:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)


def lookup(key: ColumnOrName, mapping: Mapping[Label, Label]) -> Column:
    """Look up ``key`` in a small literal ``mapping``, returning null if it is missing."""
    return try_element_at(
        map_from_arrays(lit(list(mapping)), lit(list(mapping.values()))), key
    )
