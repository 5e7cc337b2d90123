"""Exact money arithmetic. Every metric is rounded once, half away from zero; division by zero returns null.

Two deliberate design choices:

* Amounts are kept as integer cents in longs until they are summed. Decimals of over 18 digits are heap objects
  in Spark, and summing them row by row costs more than reading the rows.
* Quotients use integer division. Decimal ``/`` implicitly rounds to as few as six places, and double rounding
  can change the last digit.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, shiftright, struct, try_mod, when

from tallyhouse.functions.columns import (
    ColumnOrName,
    Operand,
    as_column,
    integer_divide,
)

CENT = Decimal("0.01")
THOUSANDTH = Decimal("0.001")

_LOW_BITS = 16


def round_thousandths(value: Column) -> Column:
    """Divide a long by 1000, rounding half away from zero."""
    return integer_divide(value + when(value < 0, -500).otherwise(500), 1000)


def from_cents(cents: ColumnOrName) -> Column:
    """Convert integer cents to a decimal amount."""
    return as_column(cents) * CENT


def sum_cents(cents: ColumnOrName) -> Column:
    """Return the exact sum of a column of cents as a decimal amount.

    The grand total of a very large table overflows a long, so the high and low bits are summed separately.
    """
    return _combine_high_low_sums(*_sum_high_low_bits(cents))


def subtotal_cents(cents: ColumnOrName) -> Column:
    """Sum like ``sum_cents``, but return a struct of longs for further aggregation by ``sum_subtotals``."""
    high, low = _sum_high_low_bits(cents)
    return struct(high.alias("high"), low.alias("low"))


def sum_subtotals(name: str) -> Column:
    """Return the exact sum of a ``subtotal_cents`` column as a decimal amount."""
    return _combine_high_low_sums(F.sum(f"{name}.high"), F.sum(f"{name}.low"))


def round_metric(value: ColumnOrName, scale: int = 0) -> Column:
    """Round ``value`` to ``scale`` decimal places for reporting."""
    return as_column(value).cast(f"decimal(20,{scale})")


def ratio(
    numerator: ColumnOrName, denominator: Operand, scale: int = 0, factor: int = 1
) -> Column:
    """Return ``factor * numerator / denominator`` to ``scale`` places, using integer division in half-units."""
    half_units = integer_divide(
        as_column(numerator) * Decimal(2 * factor * 10**scale), denominator
    )
    return round_metric(half_units * Decimal(5).scaleb(-scale - 1), scale)


def percent(part: ColumnOrName, total: Operand, scale: int = 1) -> Column:
    """Return ``part`` as a percentage of ``total``."""
    return ratio(part, total, scale, factor=100)


def change_percent(value: ColumnOrName, base: ColumnOrName, scale: int = 1) -> Column:
    """Return the percentage change from ``base`` to ``value``."""
    base = as_column(base)
    return percent(as_column(value) - base, base, scale)


def wide_product(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Multiply two counts as decimals, since the product may overflow a long."""
    return as_column(left).cast("decimal(19,0)") * as_column(right)


def truncated_ratio(numerator: Column, denominator: Column) -> Column:
    """Return the quotient truncated to six decimal places, for numerators that would overflow if scaled up."""
    millionths = integer_divide(
        try_mod(numerator, denominator) * 1_000_000, denominator
    )
    return integer_divide(numerator, denominator) + millionths * Decimal("0.000001")


def ratio_sort_key(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return a sort key with exactly the same ordering and ties as the unrounded quotient of two amounts.

    The key holds the first 42 decimal places, enough to distinguish any two quotients of 21-digit operands.
    """
    digit_groups = []
    remainder = as_column(numerator)
    denominator = as_column(denominator)
    for _ in range(4):
        digit_groups.append(integer_divide(remainder, denominator))
        remainder = try_mod(remainder, denominator) * Decimal(10**14)
    return when(denominator != 0, array(*digit_groups))


def share_excess(
    part: ColumnOrName, total: ColumnOrName, threshold_pct: Operand
) -> Column:
    """Return a value with the sign of ``100 * part / total - threshold_pct``, to compare shares without dividing."""
    total = as_column(total)
    excess = as_column(part) * 100 - total * as_column(threshold_pct)
    return when(total > 0, excess).when(total < 0, -excess)


def _sum_high_low_bits(cents: ColumnOrName) -> tuple[Column, Column]:
    cents = as_column(cents)
    return F.sum(shiftright(cents, _LOW_BITS)), F.sum(
        cents.bitwiseAND(2**_LOW_BITS - 1)
    )


def _combine_high_low_sums(high: Column, low: Column) -> Column:
    return high * (2**_LOW_BITS * CENT) + low * CENT
