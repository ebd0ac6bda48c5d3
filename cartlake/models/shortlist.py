"""Per-partition candidate scoring and pruning, so tasks emit only each buyer's top products."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce

# Pickle this module by value so that executors do not need to import the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Round scores so that floating-point summation order does not affect tie-breaking.
SCORE_DECIMALS = 12
_ROUNDING_MARGIN = 1e-9
_LISTS_PER_BATCH = 1024
_ARRAY_COLUMNS = ("item", "family", "n_buyers", "strength", "stands_in")
_SCHEMA = "buyer long, item long, family long, low double, is_exact boolean, is_settled boolean"


def shortlist(candidate_lists: DataFrame, n: int, n_purchases: int) -> DataFrame:
    """Return the candidates that could rank in each buyer's top `n`.

    `candidate_lists` has one row per `buyer` and `source`, with `weight`, `slack` and candidates in
    the parallel arrays `item`, `family`, `n_buyers`, `strength` and `stands_in`. `is_settled` is
    true when no sentinel (`stands_in`) ranks in the buyer's top `n`; otherwise the buyer gets a
    single row. `is_exact` is true when no unscanned link can increase the lower-bound score `low`.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_buyer(batches):
            yield _prune_candidates(_score_bounds(table, n_purchases), n)

    # Spark's Arrow writer takes quadratic time on consecutive null arrays, so use empty arrays.
    candidate_lists = candidate_lists.withColumns(
        {name: coalesce(name, array()) for name in _ARRAY_COLUMNS}
    )
    return (
        candidate_lists.repartition("buyer")
        .sortWithinPartitions("buyer")
        .mapInArrow(process_partition, _SCHEMA)
    )


def _rebatch_by_buyer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch rows sorted by buyer into small tables, keeping each buyer's rows together."""
    buffer = []
    for batch in batches:
        for start in range(0, len(batch), _LISTS_PER_BATCH):
            chunk = batch.slice(start, _LISTS_PER_BATCH)
            buyers = chunk["buyer"].to_numpy()
            if last_buyer_start := int(np.searchsorted(buyers, buyers[-1])):
                yield pa.Table.from_batches([*buffer, chunk[:last_buyer_start]])
                buffer = []
            buffer.append(chunk[last_buyer_start:])
    if buffer:
        yield pa.Table.from_batches(buffer)


def _score_bounds(table: pa.Table, n_purchases: int) -> dict[str, np.ndarray]:
    """Compute `low` and `high` score bounds per unpurchased candidate, sorted by buyer and item."""
    buyers, buyer_idx = np.unique(table["buyer"].to_numpy(), return_inverse=True)
    source, weight, slack = (
        table[name].to_numpy() for name in ("source", "weight", "slack")
    )
    item, family, n_buyers, strength, is_sentinel = (
        pc.list_flatten(table[name]).to_numpy() for name in _ARRAY_COLUMNS
    )
    lengths = pc.list_value_length(table["item"]).to_numpy()
    row_idx = np.repeat(np.arange(len(table)), lengths)

    def encode_key(buyer: np.ndarray, node_id: np.ndarray) -> np.ndarray:
        return (buyer << 33) + 2 * node_id.astype(np.int64)

    candidate_keys = encode_key(buyer_idx[row_idx], item) + is_sentinel
    unique_keys, first_idx, key_idx = np.unique(
        candidate_keys, return_index=True, return_inverse=True
    )
    link_score = np.bincount(key_idx, weight[row_idx] * strength)
    seen_slack = np.bincount(key_idx, slack[row_idx] * (strength > 0))

    is_new_item = (item[first_idx] > 0) & ~np.isin(
        unique_keys, encode_key(buyer_idx, source), assume_unique=True
    )
    buyer = buyer_idx[row_idx[first_idx[is_new_item]]]
    item, family, n_buyers, is_sentinel = (
        values[first_idx[is_new_item]]
        for values in (item, family, n_buyers, is_sentinel)
    )
    family_idx = np.searchsorted(unique_keys, encode_key(buyer, family))
    has_family_link = unique_keys[family_idx] == encode_key(buyer, family)
    low = (
        n_buyers / n_purchases
        + link_score[is_new_item]
        + link_score[family_idx] * has_family_link
    )
    high = low + (
        np.bincount(buyer_idx, slack)[buyer]
        - seen_slack[is_new_item]
        - seen_slack[family_idx] * has_family_link
    )
    candidates = {
        "buyer": buyers[buyer],
        "item": item,
        "family": family,
        "stands_in": is_sentinel,
    }
    return candidates | {"low": np.where(is_sentinel, high, low), "high": high}


def _prune_candidates(bounds: dict[str, np.ndarray], n: int) -> pa.RecordBatch:
    """Select the output rows of `shortlist`. The sort is stable, so ties go to the smallest item."""
    sort_idx = np.lexsort((-bounds["low"].round(SCORE_DECIMALS), bounds["buyer"]))
    ranked = {name: values[sort_idx] for name, values in bounds.items()}
    _, starts, sizes = np.unique(ranked["buyer"], return_index=True, return_counts=True)
    rank = np.arange(len(sort_idx)) - starts.repeat(sizes)
    low = ranked["low"]
    high = ranked["high"]
    is_sentinel = ranked["stands_in"]

    is_settled = ~np.logical_or.reduceat(is_sentinel & (rank < n), starts).repeat(sizes)
    threshold = np.minimum.reduceat(np.where(rank < n, low, np.inf), starts).repeat(
        sizes
    )
    keep_mask = np.where(
        is_settled, (high >= threshold - _ROUNDING_MARGIN) & ~is_sentinel, rank == 0
    )
    id_columns = {
        name: ranked[name][keep_mask].astype(np.int64)
        for name in ("buyer", "item", "family")
    }
    score_columns = {
        "low": low[keep_mask],
        "is_exact": (high <= low)[keep_mask],
        "is_settled": is_settled[keep_mask],
    }
    return pa.record_batch(id_columns | score_columns)
