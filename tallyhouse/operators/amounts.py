"""Gross, net and margin amounts of an order line. Each is computed exactly and rounded to cents before aggregation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, isnull

from tallyhouse.functions.money import round_thousandths

# SQL expressions for a line's unrounded gross, net and margin, keyed by stored column name.
AMOUNT_EXPRESSIONS = {
    "importe_bruto": "cantidad * precio_unitario",
    "importe_neto": "cantidad * precio_unitario * (1 - descuento_pct)",
    "margen": "cantidad * precio_unitario * (1 - descuento_pct) - cantidad * costo_unitario",
}


def exact_amount(name: str) -> Column:
    """Return the unrounded amount defined by ``name`` in ``AMOUNT_EXPRESSIONS``."""
    return expr(AMOUNT_EXPRESSIONS[name])


def with_amounts(lines: DataFrame) -> DataFrame:
    """Add ``importe_bruto``, ``importe_neto`` and ``margen`` in their stored decimal type, with null on overflow."""
    return lines.withColumns(
        {
            name: exact_amount(name).try_cast("decimal(14,2)")
            for name in AMOUNT_EXPRESSIONS
        }
    )


def amount_rules() -> dict[str, Column]:
    """Return validation rules that flag amounts that overflowed in ``with_amounts``, assuming non-null inputs."""
    return {f"{name} is too large": isnull(name) for name in AMOUNT_EXPRESSIONS}


def with_cents(lines: DataFrame) -> DataFrame:
    """Add the line amounts as longs for aggregation: ``gross_cents``, ``net_cents`` and ``margin_cents``.

    Also adds the per-unit values ``price_cents``, ``cost_cents`` and ``discount_mils`` (thousandths). They have at
    most 12 digits and a double holds 15, so this cheap conversion is exact. Amounts that fit their stored type
    stay below 10**17 in thousandths of a cent, so the arithmetic cannot overflow.
    """
    with_unit_values = lines.selectExpr(
        "*",
        "bigint(rint(double(precio_unitario) * 100)) AS price_cents",
        "bigint(rint(double(costo_unitario) * 100)) AS cost_cents",
        "bigint(rint(double(descuento_pct) * 1000)) AS discount_mils",
    )
    return with_line_cents(with_unit_values)


def with_line_cents(lines: DataFrame) -> DataFrame:
    """Add gross, net and margin cents to lines that already have the per-unit columns of ``with_cents``."""
    return lines.withColumns(
        {
            "gross_cents": expr("cantidad * price_cents"),
            "net_cents": round_thousandths(
                expr("cantidad * (price_cents * (1000 - discount_mils))")
            ),
            "margin_cents": round_thousandths(
                expr(
                    "cantidad * (price_cents * (1000 - discount_mils) - cost_cents * 1000)"
                )
            ),
        }
    )
