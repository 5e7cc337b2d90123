"""Low-rank user-item matrix factorisation by randomised subspace iteration (Halko, Martinsson and Tropp, 2011).

MLlib's ALS solves each item in one task, which receives the factors of all that item's users: for a best seller,
nearly every customer. It also requires 32-bit ids. Here every step is a join and a sum with map-side partial
aggregation, and only a ``rank`` by ``rank`` matrix is collected to the driver.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    explode,
    flatten,
    get,
    lit,
    log1p,
    posexplode,
    transform,
    xxhash64,
    zip_with,
)

from tallyhouse.runtime import broadcast_if_small, checkpoint

# Eigenvalues below this fraction of the largest one are treated as rounding noise.
_TOLERANCE = 1e-12


def factorize(
    user_items: DataFrame, items: DataFrame, rank: int, passes: int, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Return the latent ``factors`` of each ``owner`` and each ``item``. Their dot product is the affinity score.

    ``user_items`` has ``owner`` and an ``items`` array; an owner may span several rows but must not repeat an item.
    ``items`` has each ``item`` with its ``count`` of owners. Both are read repeatedly, so they should be materialised.
    """
    factor_cols = [f"axis_{i}" for i in range(rank)]
    item_count = items.count()

    def sum_factors(df: DataFrame, key: str) -> DataFrame:
        return df.groupBy(key).agg(array(*map(F.sum, factor_cols)).alias("factors"))

    def compute_user_factors(item_factors: DataFrame) -> DataFrame:
        item_factors = broadcast_if_small(
            _unpack_factors(item_factors, "item", factor_cols), item_count
        )
        return sum_factors(
            user_items.select("owner", explode("items").alias("item")).join(
                item_factors, "item"
            ),
            "owner",
        )

    # Initialise the first factor from popularity, which approximates the top singular vector, and the rest randomly.
    noise = (
        xxhash64("item", lit(seed), lit(name)) / 2.0**63 for name in factor_cols[1:]
    )
    item_factors = items.select("item", array(log1p("count"), *noise).alias("factors"))
    for _ in range(passes):
        contributions = user_items.join(
            _unpack_factors(compute_user_factors(item_factors), "owner", factor_cols),
            "owner",
        )
        item_factors = _orthonormalize(
            sum_factors(
                contributions.select(explode("items").alias("item"), *factor_cols),
                "item",
            ),
            rank,
        )
    return (
        compute_user_factors(item_factors).withColumn(
            "factors", _cast_to_float(col("factors"))
        ),
        item_factors,
    )


def _unpack_factors(df: DataFrame, key: str, factor_cols: Sequence[str]) -> DataFrame:
    return df.select(key, *(get("factors", i) for i in range(len(factor_cols)))).toDF(
        key, *factor_cols
    )


def _orthonormalize(item_factors: DataFrame, rank: int) -> DataFrame:
    """Transform the factors into an orthonormal basis of the same subspace."""
    item_factors = checkpoint(item_factors)
    outer_product = flatten(
        transform("factors", lambda x: transform("factors", lambda y: x * y))
    )
    gram = np.zeros(rank * rank)
    for index, total in (
        item_factors.select(posexplode(outer_product))
        .groupBy("pos")
        .sum("col")
        .collect()
    ):
        gram[index] = total
    eigenvalues, eigenvectors = np.linalg.eigh(gram.reshape(rank, rank))
    norms = np.sqrt(
        np.where(eigenvalues > _TOLERANCE * eigenvalues.max(), eigenvalues, np.inf)
    )

    def project_onto(vector: Column) -> Column:
        return aggregate(
            zip_with("factors", vector, lambda x, y: x * y),
            lit(0.0),
            lambda acc, x: acc + x,
        )

    return item_factors.withColumn(
        "factors",
        _cast_to_float(transform(lit((eigenvectors / norms).T.tolist()), project_onto)),
    )


def _cast_to_float(factors: Column) -> Column:
    """Cast to single precision to drop the low-order digits, which depend on summation order."""
    return factors.cast("array<float>")
