"""Top-k recommendations of items that each owner does not have yet.

Joining every owned item to all co-occurring items multiplies the rows by the catalogue size. Scores are computed as a
block matrix product instead: owners are hashed into shards and candidates into blocks, and a task scores one shard
against one block, tile by tile, emitting only each owner's top candidates. Nothing is collected or broadcast.
Functions that run in tasks are nested, so executors do not need this package installed.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    collect_set,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
    zeroifnull,
)

from tallyhouse.operators.patterns import collect_item_sets, top_per_group
from tallyhouse.runtime import (
    checkpoint,
    run_concurrently,
    checkpoint_to_parquet,
    shuffle_partitions,
    spread,
)

# Approximate maximum number of values that a task receives from a shard, and likewise from a block.
BLOCK_VALUES = 8_000_000

# Maximum size of either dimension of a matrix tile in a task.
TILE_SIZE = 2048


def recommend_by_pairs(
    owned: DataFrame,
    pairs: DataFrame,
    tile_size: int = TILE_SIZE,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return each ``owner``'s top unowned ``item`` and its co-occurrence ``score``. Ties go to the lower item id.

    ``owned`` has ``owner`` and ``item``, duplicates allowed. ``pairs`` has ``item_a``, ``item_b`` and a positive
    ``together``, one row per pair. An item's score sums ``together`` over the owner's distinct items and is exact up
    to 2**53. Owners without a candidate are omitted.
    """

    def score_block(shard: pa.Table, block: pa.Table) -> pa.Table:
        owners, owner_idx = np.unique(shard["owner"].to_numpy(), return_inverse=True)
        owner_idx = owner_idx[pc.list_parent_indices(shard["items"]).to_numpy()]
        items = pc.list_flatten(shard["items"])
        block = block.sort_by("item")
        best = np.zeros((2, len(owners)), np.int64)
        for candidate_start in range(0, len(block), tile_size):
            candidates = block[candidate_start : candidate_start + tile_size]
            partners, pair_rows = np.unique(
                pc.list_flatten(candidates["partners"]).to_numpy(), return_inverse=True
            )
            pair_cols = pc.list_parent_indices(candidates["partners"]).to_numpy()
            counts = pc.list_flatten(candidates["counts"]).to_numpy()
            partner_idx, candidate_idx = (
                pc.index_in(items, value_set).fill_null(-1).to_numpy()
                for value_set in (pa.array(partners), candidates["item"])
            )
            for owner_start in range(0, len(owners), tile_size):
                entries = np.flatnonzero(
                    (owner_idx >= owner_start) & (owner_idx < owner_start + tile_size)
                )
                scores = np.zeros(
                    (min(tile_size, len(owners) - owner_start), len(candidates))
                )
                for partner_start in range(0, len(partners), tile_size):
                    tile_entries = entries[
                        partner_idx[entries] // tile_size == partner_start // tile_size
                    ]
                    pair_mask = pair_rows // tile_size == partner_start // tile_size
                    ownership = np.zeros(
                        (len(scores), min(tile_size, len(partners) - partner_start))
                    )
                    ownership[
                        owner_idx[tile_entries] - owner_start,
                        partner_idx[tile_entries] - partner_start,
                    ] = 1
                    cooccurrence = np.zeros((ownership.shape[1], len(candidates)))
                    cooccurrence[
                        pair_rows[pair_mask] - partner_start, pair_cols[pair_mask]
                    ] = counts[pair_mask]
                    scores += ownership @ cooccurrence
                entries = entries[candidate_idx[entries] >= 0]
                scores[owner_idx[entries] - owner_start, candidate_idx[entries]] = 0
                tile_best = np.stack(
                    [
                        candidates["item"].to_numpy()[scores.argmax(axis=1)],
                        scores.max(axis=1).astype(int),
                    ]
                )
                np.copyto(
                    best[:, owner_start : owner_start + tile_size],
                    tile_best,
                    where=tile_best[1] > best[1, owner_start : owner_start + tile_size],
                )
        return pa.table({"owner": owners, "item": best[0], "score": best[1]}).filter(
            best[1] > 0
        )

    def checkpoint_owner_items() -> tuple[DataFrame, int]:
        item_sets = checkpoint_to_parquet(collect_item_sets(owned, ["owner"], "item"))
        return item_sets, item_sets.agg(zeroifnull(F.sum(size("items")))).first()[0]

    pairs = checkpoint(pairs)
    (owner_items, owned_count), pair_count = run_concurrently(
        owned.sparkSession, checkpoint_owner_items, pairs.count
    )
    # Each candidate's partner list is bounded by the catalogue size.
    candidates = (
        pairs.selectExpr(
            "together", "stack(2, item_a, item_b, item_b, item_a) AS (item, partner)"
        )
        .groupBy("item")
        .agg(collect_list(struct("partner", "together")).alias("cells"))
        .selectExpr("item", "cells.partner AS partners", "cells.together AS counts")
    )
    task_estimates = owned_count / block_values, 2 * pair_count / block_values
    return _blockwise_top_k(
        owner_items, candidates, task_estimates, score_block, "bigint", 1
    ).drop("place")


def recommend_by_factors(
    owner_factors: DataFrame,
    item_factors: DataFrame,
    owned: DataFrame,
    limit: int,
    block_values: int = BLOCK_VALUES,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return each ``owner``'s top ``limit`` unowned items by factor dot product, with their rank as ``place``.

    ``owner_factors`` has ``owner`` and ``factors``, ``item_factors`` has ``item`` and ``factors``, and ``owned`` has
    ``owner`` and ``item``. Every item is a candidate for every owner, and ties go to the lower item id.
    """

    def score_block(shard: pa.Table, block: pa.Table) -> pa.Table:
        def to_factor_matrix(table: pa.Table) -> np.ndarray:
            return (
                pc.list_flatten(table["factors"])
                .to_numpy()
                .reshape(len(table), -1)
                .astype(float)
            )

        block = block.sort_by("item")
        shape = (len(shard), limit)
        best_items = np.zeros(shape, np.int64)
        best_scores = np.full(shape, -np.inf)
        for owner_start in range(0, len(shard), tile_size):
            owner_tile, top_items, top_scores = (
                data[owner_start : owner_start + tile_size]
                for data in (shard, best_items, best_scores)
            )
            owner_idx = pc.list_parent_indices(owner_tile["items"]).to_numpy()
            row_idx = np.arange(len(owner_tile))
            for candidate_start in range(0, len(block), tile_size):
                candidates = block[candidate_start : candidate_start + tile_size]
                # Put the current top-k first so that they win ties against the higher ids in this tile.
                scores = np.hstack(
                    [
                        top_scores,
                        to_factor_matrix(owner_tile) @ to_factor_matrix(candidates).T,
                    ]
                )
                prev_top_items = top_items.copy()
                candidate_idx = (
                    pc.index_in(
                        pc.list_flatten(owner_tile["items"]), candidates["item"]
                    )
                    .fill_null(-1)
                    .to_numpy()
                )
                scores[
                    owner_idx[candidate_idx >= 0],
                    limit + candidate_idx[candidate_idx >= 0],
                ] = -np.inf
                padded_ids = np.append(
                    np.zeros(limit, np.int64), candidates["item"].to_numpy()
                )
                for rank in range(limit):
                    best_idx = scores.argmax(axis=1)
                    top_items[:, rank] = np.where(
                        best_idx < limit,
                        prev_top_items[row_idx, best_idx % limit],
                        padded_ids[best_idx],
                    )
                    top_scores[:, rank], scores[row_idx, best_idx] = (
                        scores[row_idx, best_idx],
                        -np.inf,
                    )
        valid_idx = np.nonzero(best_scores > -np.inf)
        owner_ids = shard["owner"].take(valid_idx[0])
        return pa.table(
            {
                "owner": owner_ids,
                "item": best_items[valid_idx],
                "score": best_scores[valid_idx],
            }
        )

    # Each owner's item set is bounded by the catalogue size.
    owner_items = checkpoint_to_parquet(
        owner_factors.join(
            owned.groupBy("owner").agg(collect_set("item").alias("items")),
            "owner",
            "left",
        ).selectExpr(
            "bigint(owner) AS owner",
            "factors",
            "CAST(coalesce(items, array()) AS array<bigint>) AS items",
        )
    )
    candidates = checkpoint(item_factors).selectExpr("bigint(item) AS item", "factors")
    task_estimates = (
        owner_items.agg(zeroifnull(F.sum(size("factors") + size("items")))).first()[0]
        / block_values,
        candidates.agg(zeroifnull(F.sum(size("factors")))).first()[0] / block_values,
    )
    return _blockwise_top_k(
        owner_items, candidates, task_estimates, score_block, "double", limit
    ).drop("score")


def _blockwise_top_k(
    owner_items: DataFrame,
    candidates: DataFrame,
    task_estimates: tuple[float, float],
    score_block: Callable[[pa.Table, pa.Table], pa.Table],
    score_type: str,
    limit: int,
) -> DataFrame:
    """Score every owner shard against every candidate block and keep each owner's top ``limit`` items.

    ``task_estimates`` holds the number of tasks that the owners and the candidates would each fill.
    """

    def hash_to_bucket(key: str, num_buckets: int) -> Column:
        return pmod(xxhash64(key), num_buckets).cast("int")

    def explode_buckets(num_buckets: int) -> Column:
        return explode(sequence(lit(0), lit(num_buckets - 1)))

    num_blocks = int(task_estimates[1]) + 1
    # More shards increase parallelism, but each gets a copy of the candidates, so two per core are enough.
    spark = owner_items.sparkSession
    target_tasks = min(
        shuffle_partitions(spark), 2 * spark.sparkContext.defaultParallelism
    )
    parallel_shards = min(
        target_tasks // num_blocks,
        int(8 * task_estimates[0] / max(task_estimates[1], 1e-9)),
    )
    num_shards = max(int(task_estimates[0]) + 1, parallel_shards)
    keys = ["shard", "block"]
    owner_shards = owner_items.withColumn(
        "shard", hash_to_bucket("owner", num_shards)
    ).withColumn("block", explode_buckets(num_blocks))
    candidate_blocks = candidates.withColumn(
        "block", hash_to_bucket("item", num_blocks)
    ).withColumn("shard", explode_buckets(num_shards))
    cogrouped = (
        spread(owner_shards, *keys)
        .groupBy(keys)
        .cogroup(spread(candidate_blocks, *keys).groupBy(keys))
    )
    top_per_block = cogrouped.applyInArrow(
        score_block, f"owner bigint, item bigint, score {score_type}"
    )
    return top_per_group(top_per_block, ["owner"], [desc("score"), "item"], limit)
