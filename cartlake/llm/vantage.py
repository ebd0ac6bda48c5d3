"""Find all pairs of 64-bit fingerprints within a Hamming distance using vantage-point trees.

A node assigns fingerprints near its vantage point to its inner branch and distant ones to its
outer branch. By the triangle inequality, two fingerprints at distance r differ by at most r in
their distance to the vantage point. If the branches overlap by r, every close pair therefore shares
at least one branch, and no cross-branch comparisons are needed.

On all 64 bits with r = 3 the overlap is 29% of a node, and the cost grows as n^1.58. So the bits
are partitioned across r // 2 + 1 trees. A close pair differs in at most one bit of some tree, the
overlap falls to 14%, and the cost grows as n^1.23. No pair is missed, and each is verified on all
64 bits.

Spark traverses the upper levels and shuffles the subtrees as shards, which tasks search locally.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from cartlake.operators.frames import union_by_name
from cartlake.operators.joins import join_lookup
from cartlake.sources.scratch import scratch_table

SHARD_ROWS = 1_000_000

_BRANCH_SHARE = 0.6
_REFINEMENTS = 3
_LEAF_ROWS = 192
_VANTAGE_TRIALS = 8
_COMPARISONS_PER_BATCH = 1 << 20
_SHARD_KEYS = ["mask", "vantage"]

PairBatches = Iterator[tuple[np.ndarray, np.ndarray]]


def find_close_pairs(
    fingerprints_df: DataFrame, radius: int, shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """Return all pairs `a` < `b` of distinct `fingerprint` values within Hamming distance `radius`.

    `fingerprints_df` is read more than once, so it should be materialized.
    """
    return _search_shards(fingerprints_df, radius, shard_rows, _concat_pairs)


def spanning_edges(
    fingerprints_df: DataFrame, radius: int, shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """Return edges (`a`, `b`) with the same connected components as `find_close_pairs`.

    Each shard emits fewer edges than it has rows, which avoids quadratic output for dense clusters.
    """
    return _search_shards(fingerprints_df, radius, shard_rows, _star_edges)


def _search_shards(
    fingerprints_df: DataFrame, radius: int, shard_rows: int, reduce_pairs: Callable
) -> DataFrame:
    def search_shard(shard: pa.Table) -> pa.Table:
        values = np.unique(shard["fingerprint"].to_numpy())
        mask = np.int64(shard["mask"][0].as_py()).view(np.uint64)
        a, b = reduce_pairs(
            _search_local_tree(values.view(np.uint64), mask, radius), len(values)
        )
        return pa.table({"a": values[a], "b": values[b]})

    shards_df = overlapping_shards(fingerprints_df, radius, shard_rows)
    return (
        shards_df.groupBy(*_SHARD_KEYS)
        .applyInArrow(search_shard, "a long, b long")
        .distinct()
    )


def overlapping_shards(
    fingerprints_df: DataFrame, radius: int, shard_rows: int
) -> DataFrame:
    """Assign each `fingerprint` to all its shards, keyed by tree `mask` and `vantage` point.

    Skewed shards with more than `shard_rows` rows are split further down the tree. Any that remain
    oversized are hashed into blocks, and each pair of blocks forms a shard.
    """
    n_trees = radius // 2 + 1
    masks = [
        sum(1 << bit for bit in range(tree, 64, n_trees)) for tree in range(n_trees)
    ]
    signed_masks = lit(np.array(masks, np.uint64).view(np.int64).tolist()).cast(
        "array<long>"
    )
    roots_df = fingerprints_df.select(
        "fingerprint", explode(signed_masks).alias("mask")
    )

    min_levels = math.ceil(
        math.log2(2 * fingerprints_df.sparkSession.sparkContext.defaultParallelism)
    )
    levels = max(min_levels, _tree_depth(fingerprints_df.count(), shard_rows))
    shards_df = _descend(roots_df.withColumn("vantage", xxhash64("mask")), levels)

    completed_dfs = []
    for refinements_left in reversed(range(_REFINEMENTS + 1)):
        oversized_counts_df = scratch_table(
            shards_df.groupBy(*_SHARD_KEYS).count().filter(col("count") > shard_rows)
        )
        if (max_count := oversized_counts_df.agg(F.max("count")).first()[0]) is None:
            break
        with_counts_df = scratch_table(
            join_lookup(shards_df, oversized_counts_df, _SHARD_KEYS)
        )
        completed_dfs.append(with_counts_df.filter("count IS NULL").drop("count"))
        oversized_df = with_counts_df.filter("count IS NOT NULL")
        if refinements_left:
            shards_df = _descend(oversized_df, _tree_depth(max_count, shard_rows) + 1)
        else:
            shards_df = _pair_blocks(oversized_df, shard_rows)
    return union_by_name([*completed_dfs, shards_df])


def _tree_depth(n_rows: int, shard_rows: int) -> int:
    return math.ceil(math.log(max(n_rows / shard_rows, 1), 1 / _BRANCH_SHARE))


def _descend(df: DataFrame, levels: int) -> DataFrame:
    """Move rows down the tree. A node's vantage point is a hash of its path, so none is stored.

    The median distance to such a point is half the tree's bits. Rows at the median go to both branches.
    """
    median_offset = "bit_count((fingerprint ^ vantage) & mask) - bit_count(mask) div 2"
    sides = f"CASE sign({median_offset}) WHEN -1 THEN array(0) WHEN 1 THEN array(1) ELSE array(0, 1) END"
    for _ in range(levels):
        branches_df = df.selectExpr(
            "fingerprint", *_SHARD_KEYS, f"explode({sides}) AS side"
        )
        df = branches_df.selectExpr(
            "fingerprint", "mask", "xxhash64(vantage, side) AS vantage"
        )
    return df


def _pair_blocks(oversized_df: DataFrame, shard_rows: int) -> DataFrame:
    n_blocks = ceil(2 * col("count") / shard_rows)
    block_id = pmod(xxhash64("fingerprint"), n_blocks)
    paired_df = oversized_df.withColumn(
        "other", explode(sequence(lit(0), n_blocks - 1))
    )
    shard_id = xxhash64(
        "vantage", least(block_id, "other"), greatest(block_id, "other")
    )
    return paired_df.select("fingerprint", "mask", shard_id.alias("vantage"))


def _search_local_tree(values: np.ndarray, mask: np.uint64, radius: int) -> PairBatches:
    """Yield index batches of close pairs, including all that differ in at most one masked bit."""
    stack = [np.arange(len(values))]
    while stack:
        indices = stack.pop()
        node_values = values[indices]
        if len(indices) > _LEAF_ROWS and (
            branches := _split_by_vantage(node_values & mask)
        ):
            stack += [indices[branch] for branch in branches]
            continue
        batch_size = max(1, _COMPARISONS_PER_BATCH // len(indices))
        for start in range(0, len(indices), batch_size):
            distances = np.bitwise_count(
                node_values[start : start + batch_size, None] ^ node_values[start:]
            )
            a, b = np.divmod(np.flatnonzero(distances <= radius), distances.shape[1])
            if (is_ordered := a < b).any():
                yield indices[start + a[is_ordered]], indices[start + b[is_ordered]]


def _split_by_vantage(masked: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Split at the median distance to a sampled vantage point, if that reduces comparisons."""
    for vantage in masked[:: len(masked) // _VANTAGE_TRIALS]:
        distances = np.bitwise_count(masked ^ vantage)
        median = np.searchsorted(np.bincount(distances).cumsum(), len(masked) / 2)
        inner = distances <= median
        outer = distances >= median
        if (
            np.count_nonzero(inner) ** 2 + np.count_nonzero(outer) ** 2
            < 0.95 * len(masked) ** 2
        ):
            return inner, outer
    return None


def _concat_pairs(batches: PairBatches, n_values: int) -> np.ndarray:
    return np.hstack([np.empty((2, 0), int), *map(np.stack, batches)])


def _star_edges(batches: PairBatches, n_values: int) -> tuple[np.ndarray, np.ndarray]:
    """Use union-find to pair each non-root index with the smallest index in its component."""
    parents = np.arange(n_values)

    def find(indices: np.ndarray) -> np.ndarray:
        roots = parents[indices]
        while ((ancestors := parents[roots]) != roots).any():
            parents[indices] = roots = ancestors
        return roots

    for a, b in batches:
        while (is_disjoint := (a := find(a)) != (b := find(b))).any():
            a, b = a[is_disjoint], b[is_disjoint]
            np.minimum.at(parents, np.maximum(a, b), np.minimum(a, b))
    non_roots = np.flatnonzero(parents != np.arange(n_values))
    return find(non_roots), non_roots
