"""Row validation against a table's declared constraints and existing rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, isnotnull, isnull, lit, when

from tallyhouse.functions.columns import first_match
from tallyhouse.functions.text import normalize_code
from tallyhouse.operators.bitmaps import PackedKeys
from tallyhouse.operators.patterns import with_match_flag
from tallyhouse.sources.schema import TableSpec
from tallyhouse.sources.tables import BROKEN_RULE

# Parent tables for foreign key checks, by name: a DataFrame with unique keys or, for a large table, a key bitmap.
Parents = Mapping[str, DataFrame | PackedKeys]


def validate_rows(
    df: DataFrame,
    spec: TableSpec,
    parents: Parents,
    *,
    extra_rules: Mapping[str, Column] | None = None,
    key_suffices: Column | bool = False,
) -> DataFrame:
    """Add ``broken_rule``: the first rule in ``spec`` or ``extra_rules`` that a row violates, or null if it is valid.

    ``extra_rules`` maps each rule name to its violation condition. Rows where ``key_suffices`` is true only need a
    non-null key. Codes in valid rows are normalised to their canonical spelling; invalid rows are left unchanged.
    """
    flagged = df.withColumns(
        {
            f"_listed_{name}": normalize_code(name, codes)
            for name, codes in spec.codes.items()
        }
    )
    for name, parent in spec.parents.items():
        keys, flag = parents[parent], f"_known_{name}"
        flagged = (
            keys.mark(flagged, flag)
            if isinstance(keys, PackedKeys)
            else with_match_flag(flagged, keys, name, flag)
        )

    key_rules = {f"{name} is missing": isnull(name) for name in spec.key}
    row_rules = {
        **{f"{name} is missing": isnull(name) for name in spec.required},
        **{
            f"{name} is not a listed code": isnull(f"_listed_{name}")
            for name in spec.codes
        },
        **{
            f"{name} is not in {parent}": ~col(f"_known_{name}")
            for name, parent in spec.parents.items()
        },
        **(extra_rules or {}),
    }
    violation = when(lit(key_suffices), first_match(key_rules)).otherwise(
        first_match(row_rules)
    )
    normalized_codes = {
        name: when(isnull(BROKEN_RULE), col(f"_listed_{name}")).otherwise(col(name))
        for name in spec.codes
    }
    return (
        flagged.withColumn(BROKEN_RULE, violation)
        .withColumns(normalized_codes)
        .select(*df.columns, BROKEN_RULE)
    )


def find_duplicate_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their row count as ``copies``."""
    return df.groupBy(*key_cols).agg(count("*").alias("copies")).filter("copies > 1")


def fill_defaults(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Fill nulls in the columns for which ``spec`` declares a default."""
    return df.withColumns(
        {
            name: coalesce(name, lit(value).cast(spec.columns[name]))
            for name, value in spec.defaults.items()
        }
    )


def flag_existing_keys(
    changes: DataFrame, existing: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Add ``already_stored`` to each change, true if its key is in ``existing``.

    Callers should filter ``existing`` to the changed keys first, so that a small batch does not shuffle a large table.
    """
    existing_keys = existing.select(*key_cols, lit(True).alias("already_stored"))
    return changes.join(existing_keys, list(key_cols), "left").withColumn(
        "already_stored", isnotnull("already_stored")
    )
