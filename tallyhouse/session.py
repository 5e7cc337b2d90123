"""SparkSession builder with the settings that the library is tuned for. Any other session works too."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Joins from a fact to a dimension too large to broadcast rely on these to handle skewed customer or product keys.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer a shuffled hash join to a sort-merge join when every partition of one side is within this size at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Delete checkpoint files once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The reports share most of their generated code, but have more stages than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Use one class loader for all sessions, so that streaming and batch jobs share the codegen cache.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site costs a dozen JVM calls per column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # AQE renders the whole query plan for its listeners after every stage.
    "spark.sql.ui.explainMode": "simple",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("tallyhouse").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
