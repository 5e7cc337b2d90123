"""Deterministic pseudo-random values derived from a row's key and a salt.

Unlike ``rand(seed)``, they do not depend on partitioning, so they are reproducible across runs, machines and task
retries.
"""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    crc32,
    floor,
    lit,
    shiftrightunsigned,
    try_mod,
    xxhash64,
)

from tallyhouse.functions.columns import (
    ColumnOrName,
    Label,
    as_column,
    to_exact_decimal,
    first_match,
)


def salted_crc32(key: ColumnOrName, salt: str) -> Column:
    """Return the unsigned CRC-32 of the key cast to a string, with the salt appended."""
    return crc32(concat(as_column(key).cast("string"), lit(salt)))


def hash_uniform(key: ColumnOrName, salt: str) -> Column:
    """Return a uniform value in [0, 1), in steps of 0.0001."""
    return (salted_crc32(key, salt) % 10_000 * Decimal("0.0001")).cast("decimal(5,4)")


def hash_uniform_53bit(key: ColumnOrName, salt: str) -> Column:
    """Return a uniform double in [0, 1) with 53-bit precision, for sampling from more than a few thousand items."""
    return (
        shiftrightunsigned(
            xxhash64(concat(as_column(key).cast("string"), lit(salt))), 11
        )
        / 2.0**53
    )


def assign_stratum(
    draw: ColumnOrName, upper_bounds: Mapping[Label, float], otherwise: Label
) -> Column:
    """Return the first label whose upper bound is greater than ``draw``, or ``otherwise``."""
    return first_match(
        {
            label: as_column(draw) < to_exact_decimal(bound)
            for label, bound in upper_bounds.items()
        },
        otherwise,
    )


def uniform_index(key: ColumnOrName, salt: str, choices: int) -> Column:
    """Return a uniformly distributed index from 1 to ``choices``, or null if ``choices`` is zero."""
    return 1 + try_mod(salted_crc32(key, salt), lit(choices))


def skewed_index(draw: ColumnOrName, choices: int, exponent: float) -> Column:
    """Return an index from 1 to ``choices``. Higher exponents skew the distribution towards lower indices."""
    return 1 + floor(F.pow(draw, exponent) * choices)
