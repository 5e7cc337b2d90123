"""Evaluation of multiple alert rules in a single pass."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, lit, struct

from tallyhouse.functions.columns import Operand, as_column


def alert_rule(
    alert_type: str, *, condition: Column, at_stake: Operand, **details: Column | str
) -> Column:
    """Build a rule for ``evaluate_alert_rules`` from its type, trigger condition, amount at stake and extra fields."""
    amount = as_column(at_stake).cast("decimal(32,6)")
    fields = {
        "alert_type": alert_type,
        "is_raised": condition,
        "at_stake": amount,
        **details,
    }
    return struct(*(lit(value).alias(name) for name, value in fields.items()))


def evaluate_alert_rules(df: DataFrame, *rules: Column) -> DataFrame:
    """Return each row once per rule it triggers, with the rule's fields as columns. All rules must share a schema."""
    return df.select("*", inline(array(*rules))).filter("is_raised").drop("is_raised")
