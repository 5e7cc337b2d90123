"""Calendar attributes of a date, computed inline so reports do not need to join a calendar table."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_add,
    date_format,
    dayofweek,
    element_at,
    get,
    lit,
    quarter,
    trunc,
    when,
    year,
)

from tallyhouse.functions.columns import ColumnOrName, as_column

# Spanish month names starting with January, and day names starting with Sunday.
MONTH_NAMES = "enero febrero marzo abril mayo junio julio agosto septiembre octubre noviembre diciembre".split()
DAY_NAMES = "domingo lunes martes miércoles jueves viernes sábado".split()

# Public holidays that fall on the same month and day every year.
HOLIDAYS = (
    "01-01",
    "03-24",
    "04-02",
    "05-01",
    "05-25",
    "06-20",
    "07-09",
    "08-17",
    "10-12",
    "11-20",
    "12-08",
    "12-25",
)

_SUNDAY, _SATURDAY = 0, 6


def month_start(day: ColumnOrName) -> Column:
    """Return the first day of the month, a cheap grouping key that can be formatted after aggregation."""
    return trunc(day, "month")


def month_label(day: ColumnOrName) -> Column:
    """Format the month as YYYY-MM."""
    return date_format(day, "yyyy-MM")


def months_apart(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, ignoring the day of the month."""
    return (year(end) - year(start)) * 12 + F.month(end) - F.month(start)


def month_name(month: ColumnOrName) -> Column:
    """Return the Spanish name of a month (1 to 12)."""
    return element_at(lit(MONTH_NAMES), as_column(month))


def weekday(day: ColumnOrName) -> Column:
    """Return the day of the week, from 0 for Sunday to 6 for Saturday."""
    return dayofweek(day) - 1


def day_name(day_of_week: ColumnOrName) -> Column:
    """Return the Spanish name of a day of the week (0 to 6)."""
    return get(lit(DAY_NAMES), day_of_week)


def skip_sunday(day: Column) -> Column:
    """Roll a Sunday forward to Monday, leaving other dates unchanged."""
    return when(weekday(day) == _SUNDAY, date_add(day, 1)).otherwise(day)


def calendar_attributes(
    day: ColumnOrName, holidays: Sequence[str] = HOLIDAYS
) -> dict[str, Column]:
    """Return the calendar dimension's columns, keyed by name. ``holidays`` use the MM-DD format."""
    month, day_of_week = F.month(day), weekday(day)
    return {
        "anio": year(day),
        "mes": month,
        "dia": F.day(day),
        "trimestre": quarter(day),
        "anio_mes": month_label(day),
        "nombre_mes": month_name(month),
        "dia_semana": day_of_week,
        "nombre_dia": day_name(day_of_week),
        "es_fin_semana": day_of_week.isin(_SATURDAY, _SUNDAY),
        "es_feriado": date_format(day, "MM-dd").isin(list(holidays)),
    }
