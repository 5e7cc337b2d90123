"""Churn model that predicts each customer's probability of becoming dormant."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    explode,
    expr,
    floor,
    lit,
    log1p,
    try_divide,
    when,
    zeroifnull,
)

from tallyhouse.models.evaluation import report_quality
from tallyhouse.plans import sales
from tallyhouse.runtime import checkpoint
from tallyhouse.sources.star import Source, Star

# Offsets of the training and scoring snapshots, in horizons before the cutoff date.
_TRAINING, _SCORING = 2, 1

# Number of risk histogram bins used to approximate the ROC curve.
_RISK_LEVELS = 10_000


def churn_risk_model(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    horizon_days: int = sales.DORMANT_DAYS,
) -> DataFrame:
    """Predict each customer's risk of making no purchase for ``horizon_days``, evaluated on the latest such period.

    Customers are scored on a snapshot taken one horizon before the cutoff. The logistic regression is trained on a
    snapshot from one horizon earlier, labelled with the activity in between, so no data after the scoring date leaks.
    """
    snapshots = _add_features(
        checkpoint(_build_snapshots(Star.open(spark, source), horizon_days))
    )
    train_df, scoring_df = (
        snapshots.filter(col("horizons_back") == offset)
        for offset in (_TRAINING, _SCORING)
    )
    predictions = _add_churn_risk(train_df, scoring_df).select(
        "cliente_id", "idle_days", "went_dormant", "risk"
    )
    report_quality("churn_risk_model", _quality(predictions), target)
    return predictions


def _build_snapshots(star: Star, horizon_days: int) -> DataFrame:
    """Build customer snapshots one and two horizons before the cutoff, labelled with churn in the next horizon."""
    age = col("age")
    return (
        sales.delivered_orders(star)
        .withColumn("horizons_back", explode(lit([_TRAINING, _SCORING])))
        .withColumn(
            "age",
            datediff(sales.cutoff(star), "fecha") - col("horizons_back") * horizon_days,
        )
        .groupBy("cliente_id", "horizons_back")
        .agg(
            F.min(when(age >= 0, age)).alias("idle_days"),
            F.max(age).alias("known_days"),
            count_if(age >= 0).alias("orders"),
            count_if(age.between(0, horizon_days - 1)).alias("latest_orders"),
            count_if(age.between(0, 3 * horizon_days - 1)).alias("recent_orders"),
            (count_if(age.between(-horizon_days, -1)) == 0).alias("went_dormant"),
        )
        .filter("orders > 0")
        .join(star.customers.select("cliente_id"), "cliente_id")
    )


def _add_features(snapshots: DataFrame) -> DataFrame:
    """Add log-scaled ``features``: recency, tenure, order counts, and orders missed at the customer's past rate."""
    missed_orders = expr("idle_days * orders / (known_days - idle_days + 30)")
    feature_cols = (
        "idle_days",
        "known_days",
        "orders",
        "latest_orders",
        "recent_orders",
        missed_orders,
    )
    return snapshots.withColumn(
        "features", array_to_vector(array(*map(log1p, feature_cols)))
    )


def _add_churn_risk(train_df: DataFrame, scoring_df: DataFrame) -> DataFrame:
    """Add the predicted ``risk``, falling back to the smoothed base rate if the training data has only one class."""
    total, churned = train_df.agg(count("*"), count_if("went_dormant")).first()
    if churned in (0, total):
        return scoring_df.withColumn("risk", lit((churned + 1) / (total + 2)))
    glm = GeneralizedLinearRegression(
        family="binomial", regParam=1e-3, maxIter=10, tol=1e-2, predictionCol="risk"
    )
    return glm.fit(
        train_df.withColumn("label", col("went_dormant").cast("double"))
    ).transform(scoring_df)


def _quality(predictions: DataFrame) -> DataFrame:
    """Compute the ROC AUC and the mean squared errors of the model and of the best constant baseline."""
    risk, went_dormant, churned, retained = map(
        col, ("risk", "went_dormant", "lost", "kept")
    )
    customer_count = F.sum(churned + retained)
    base_rate = try_divide(F.sum(churned), customer_count)
    return (
        predictions.groupBy(floor(risk * _RISK_LEVELS).alias("level"))
        .agg(
            count_if(went_dormant).alias("lost"),
            count_if(~went_dormant).alias("kept"),
            F.sum((risk - went_dormant.cast("int")) ** 2).alias("error"),
        )
        .withColumn(
            "kept_below", F.sum(retained).over(Window.orderBy("level")) - retained / 2
        )
        .agg(
            zeroifnull(customer_count).alias("customers"),
            try_divide(
                F.sum(churned * col("kept_below")),
                F.sum(churned).cast("double") * F.sum(retained),
            ).alias("roc_area"),
            try_divide(F.sum("error"), customer_count).alias("mean_squared_error"),
            (base_rate * (1 - base_rate)).alias("baseline_squared_error"),
        )
    )
