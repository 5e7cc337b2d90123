"""K-means customer segmentation, as a counterpart to the rule-based RFM segments."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, greatest, lit, log1p

from tallyhouse.functions.columns import lookup
from tallyhouse.functions.money import round_metric
from tallyhouse.plans import sales
from tallyhouse.runtime import checkpoint
from tallyhouse.sources.star import Source, Star


def customer_clusters(
    spark: SparkSession, source: Source, *, clusters: int = 7, seed: int = 1
) -> DataFrame:
    """Cluster customers with k-means on the standardised logarithms of recency, frequency and margin.

    Clusters are numbered from 1 in descending order of centroid margin.
    """
    customers = checkpoint(
        sales.customer_sales(Star.open(spark, source)).select(
            "cliente_id",
            col("idle_days").alias("recency_days"),
            col("orders").alias("frequency"),
            round_metric("margin", 2).alias("monetary"),
        )
    )
    if len(customers.take(2)) < 2:
        return customers.withColumn("cluster_no", lit(1))

    log_cols = [
        log1p(greatest(name, lit(0)))
        for name in ("recency_days", "frequency", "monetary")
    ]
    features = customers.withColumn("logarithms", array_to_vector(array(log_cols)))
    features = (
        StandardScaler(withMean=True, inputCol="logarithms", outputCol="features")
        .fit(features)
        .transform(features)
    )
    # The block solver fails when there are fewer distinct points than clusters.
    model = KMeans(k=clusters, seed=seed, maxIter=30, tol=0.02, solver="row").fit(
        features
    )
    centroids = model.clusterCenters()
    clusters_by_margin = sorted(
        range(len(centroids)), key=lambda cluster: -centroids[cluster][-1]
    )
    cluster_ranks = {
        cluster: rank for rank, cluster in enumerate(clusters_by_margin, 1)
    }
    return model.transform(features).select(
        *customers.columns, lookup("prediction", cluster_ranks).alias("cluster_no")
    )
