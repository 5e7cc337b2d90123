"""Product recommendations from matrix factorisation of customer purchase history."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    datediff,
    desc,
    explode,
    expr,
)

from tallyhouse.models.evaluation import report_quality
from tallyhouse.operators.factorization import factorize
from tallyhouse.operators.patterns import collect_item_sets, cross_join_summaries
from tallyhouse.operators.ranking import rank_rows
from tallyhouse.operators.suggestions import recommend_by_factors
from tallyhouse.plans import sales
from tallyhouse.runtime import broadcast_if_small, checkpoint, checkpoint_to_parquet
from tallyhouse.sources.star import Source, Star


def product_recommender(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    suggestions: int = 5,
    test_days: int = 90,
    rank: int = 8,
    passes: int = 3,
    seed: int = 1,
) -> DataFrame:
    """Recommend products that each customer has not yet bought, evaluated on the latest ``test_days`` days.

    Latent factors are trained on sales before the test period. ``bought_later`` flags whether the customer went on
    to buy the product. The baseline recommends the most popular products that each customer has not yet bought.
    """
    purchases = checkpoint_to_parquet(
        _split_purchases(Star.open(spark, source), test_days)
    )
    train_df = purchases.filter("NOT held_out")
    buyer_counts = checkpoint(
        train_df.select(explode("items").alias("item")).groupBy("item").count()
    )
    user_factors, item_factors = factorize(train_df, buyer_counts, rank, passes, seed)

    # Scoring requires contiguous item indices. Ranking by buyer count provides them and is also the baseline's order.
    item_index = rank_rows(buyer_counts, [desc("count"), "item"]).selectExpr(
        "item AS producto_id", "place - 1 AS item"
    )
    item_index = broadcast_if_small(item_index)
    item_factors = item_factors.withColumnRenamed("item", "producto_id").join(
        item_index, "producto_id"
    )
    interactions = purchases.select(
        "owner", "held_out", explode("items").alias("producto_id")
    ).join(item_index, "producto_id")

    recommendations = checkpoint(
        recommend_by_factors(
            user_factors,
            checkpoint(item_factors),
            interactions.filter("NOT held_out"),
            suggestions,
        )
        .join(
            interactions.filter("held_out").drop("producto_id"),
            ["owner", "item"],
            "left",
        )
        .join(item_index, "item")
        .selectExpr(
            "owner AS cliente_id",
            "int(place) AS place",
            "producto_id",
            "held_out IS TRUE AS bought_later",
        )
    )
    hits = recommendations.agg(
        count("*").alias("suggestions"), count_if("bought_later").alias("hits")
    )
    report_quality(
        "product_recommender",
        cross_join_summaries(hits, _baseline_hits(interactions, suggestions)),
        target,
    )
    return recommendations


def _split_purchases(star: Star, test_days: int) -> DataFrame:
    """Collect the set of ``items`` bought by each ``owner``, split into the training and ``held_out`` periods."""
    held_out = datediff(sales.cutoff(star), "fecha") < test_days
    orders = sales.billable_orders(star).withColumns(
        {"owner": col("cliente_id"), "held_out": held_out}
    )
    lines = star.lines.join(star.products, "producto_id", "left_semi").join(
        orders.hint("merge"), "pedido_id"
    )
    return collect_item_sets(lines, ["owner", "held_out"], "producto_id")


def _baseline_hits(interactions: DataFrame, top_k: int) -> DataFrame:
    """Count held-out first purchases among the ``top_k`` most popular products the customer had not yet bought."""
    item = col("item")
    is_train = ~col("held_out")
    customer_window = Window.partitionBy("owner")
    popularity_window = customer_window.orderBy(item)
    flags = interactions.select(
        bool_or(is_train).over(customer_window).alias("has_history"),
        bool_or(is_train).over(popularity_window.rangeBetween(0, 0)).alias("owned"),
        (item - count_if(is_train).over(popularity_window) < top_k).alias("offered"),
    )
    return flags.agg(
        count_if(expr("has_history AND offered AND NOT owned")).alias("baseline_hits")
    )
