"""Reporting of model evaluation metrics on the holdout period."""

import logging

from pyspark.sql import DataFrame

from tallyhouse.runtime import target_folder
from tallyhouse.sources.tables import StoredTable

logger = logging.getLogger(__name__)


def report_quality(model_name: str, metrics: DataFrame, target: str | None) -> None:
    """Write one row of model and baseline metrics to the ``<model_name>_quality`` table, and log it."""
    spark = metrics.sparkSession
    table = StoredTable(
        spark, target_folder(spark, target), f"{model_name}_quality"
    ).replace(metrics)
    if logger.isEnabledFor(logging.INFO):
        logger.info(
            "%s on its held-out period: %s", model_name, table.read().first().asDict()
        )
