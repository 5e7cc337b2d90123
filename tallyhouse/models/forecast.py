"""Monthly demand forecast per product, for inventory planning.

``age`` counts months back from the first test month: it is positive for history and 0 or negative for test months.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array_max,
    col,
    collect_list,
    count,
    explode,
    greatest,
    lit,
    map_from_entries,
    map_keys,
    sequence,
    sort_array,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from tallyhouse.functions.columns import sums
from tallyhouse.functions.dates import month_label, months_apart
from tallyhouse.models.evaluation import report_quality
from tallyhouse.plans import sales
from tallyhouse.runtime import checkpoint
from tallyhouse.sources.star import Source, Star

# Hyperparameter grid: the monthly decay factor for exponential smoothing, and the weight given to last year's
# seasonal effect.
_DECAYS = (0.5, 0.65, 0.8, 0.95)
_SEASONAL_WEIGHTS = (0.0, 0.5, 1.0)

# Number of backtest periods used for tuning, each as long as the forecast horizon.
_BACKTEST_FOLDS = 3


def demand_forecast(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    horizon_months: int = 3
) -> DataFrame:
    """Forecast each product's monthly units, evaluated on the latest ``horizon_months`` months.

    A single product's series is too noisy to estimate seasonality, so each forecast is the product's smoothed level
    times a catalogue-wide seasonal factor. The decay factor and seasonal weight are tuned by backtesting on earlier
    periods. The baseline is seasonal naive: the same month of the previous year.
    """
    series = checkpoint(_build_product_series(Star.open(spark, source), horizon_months))
    decay, seasonal_weight = _tune_hyperparameters(series, horizon_months)
    forecasts = _compute_forecasts(
        series, [0], [decay], [seasonal_weight], horizon_months
    ).select(
        "producto_id",
        month_label(add_months("test_start", -col("age"))).alias("anio_mes"),
        "actual_units",
        _units_at_age("own", col("age") + 12).alias("last_year_units"),
        "forecast_units",
    )
    metrics = forecasts.agg(
        count("*").alias("forecasts"),
        _absolute_error("forecast_units").alias("absolute_error"),
        _absolute_error("last_year_units").alias("baseline_absolute_error"),
    )
    report_quality("demand_forecast", metrics, target)
    return forecasts


def _build_product_series(star: Star, horizon_months: int) -> DataFrame:
    """Return one row per product with history, with age-to-units maps for it (``own``) and overall (``market``)."""
    monthly = checkpoint(
        sales.product_month_sales(star).select("producto_id", "month", "units")
    )
    test_start = monthly.agg(add_months(F.max("month"), 1 - horizon_months)).scalar()
    with_age = monthly.withColumn("test_start", test_start).withColumn(
        "age", months_apart("month", "test_start")
    )
    units_by_age = map_from_entries(sort_array(collect_list(struct("age", "units"))))
    market_series = (
        with_age.filter("age > 0")
        .groupBy("age")
        .agg(*sums("units"))
        .agg(units_by_age)
        .scalar()
    )
    return (
        with_age.groupBy("producto_id", "test_start")
        .agg(units_by_age.alias("own"), F.max("age").alias("oldest"))
        .filter("oldest > 0")
        .withColumn("market", market_series)
    )


def _tune_hyperparameters(
    series: DataFrame, horizon_months: int
) -> tuple[float, float]:
    """Grid-search the decay and seasonal weight by absolute error on backtests that end before the test months."""
    origins = [horizon_months * fold for fold in range(1, _BACKTEST_FOLDS + 1)]
    best = (
        _compute_forecasts(series, origins, _DECAYS, _SEASONAL_WEIGHTS, horizon_months)
        .groupBy("decay", "trust")
        .agg(_absolute_error("forecast_units").alias("error"))
        .orderBy("error", "trust", "decay")
        .first()
    )
    return (best.decay, best.trust) if best else (_DECAYS[0], _SEASONAL_WEIGHTS[0])


def _compute_forecasts(
    series: DataFrame,
    origins: Sequence[int],
    decays: Sequence[float],
    seasonal_weights: Sequence[float],
    horizon_months: int,
) -> DataFrame:
    """Forecast from each origin for each hyperparameter combination, using only the months before that origin."""
    origin = col("origin")
    age = col("age")
    market_level = col("market_level")
    seasonal_effect = when(
        market_level > 0,
        greatest(_units_at_age("market", age + 12), lit(0)) / market_level - 1,
    ).otherwise(0)
    return (
        series.withColumn("origin", explode(lit(list(origins))))
        .filter("oldest > origin")
        .withColumn("decay", explode(lit(list(decays))))
        .withColumn("level", greatest(_level("own", origin), lit(0)))
        .withColumn("market_level", _level("market", origin + 12))
        .withColumn("age", explode(sequence(origin, origin - (horizon_months - 1))))
        .withColumn("trust", explode(lit(list(seasonal_weights))))
        .withColumn("actual_units", _units_at_age("own", age))
        .withColumn(
            "forecast_units", col("level") * (1 + col("trust") * seasonal_effect)
        )
    )


def _units_at_age(series_col: str, age: Column) -> Column:
    return zeroifnull(try_element_at(series_col, age))


def _level(series_col: str, origin: Column) -> Column:
    """Return the exponentially weighted mean of the months before ``origin``, or null if there are none."""
    decay = col("decay")
    max_age = array_max(map_keys(series_col))
    ages = sequence(max_age, origin + 1, lit(-1))
    weighted_sum = aggregate(
        ages, lit(0.0), lambda acc, age: acc * decay + _units_at_age(series_col, age)
    )
    total_weight = (1 - F.pow(decay, max_age - origin)) / (1 - decay)
    return when(max_age > origin, weighted_sum / total_weight)


def _absolute_error(prediction_col: str) -> Column:
    return F.sum(F.abs(col(prediction_col) - col("actual_units")))
