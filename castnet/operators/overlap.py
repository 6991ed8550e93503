"""Exact top-k set overlap search that avoids an all-pairs self-join.

Seeds (the query sets) are partitioned into blocks and posting lists are sharded by owner. A block
receives each item's posting list once, however many of its seeds contain that item. Candidate
pairs are generated only within a (block, shard) task, which emits just the top `k` per seed.

Each task runs the threshold algorithm (Fagin et al., 2001), vectorized over seeds. It scans a
seed's posting lists in ascending id order, increasing the depth on every pass, and looks up the
candidates in the partially scanned lists. The scan terminates early once no unseen candidate can
beat the seed's k-th best match, so only a prefix of a frequent item's posting list is read.
"""

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from castnet.operators.ordered import number_rows, top_k
from castnet.operators.reduce import summarize, union_all
from castnet.operators.skew import Salting
from castnet.sources.scratch import stage

# Pickle this module by value so the package need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

INITIAL_DEPTH = 32
DEPTH_GROWTH_FACTOR = 4
# Maximum lookups per scanned posting. A seed that exceeds this budget is scanned deeper instead.
LOOKUPS_PER_READ = 4

POSTINGS_PER_BLOCK = 1_000_000
POSTINGS_PER_SHARD = 8_000_000
MIN_BLOCKS = 12
MIN_SHARDS = 2
PAIRS_PER_BATCH = 1 << 17

# Two integers are packed into one sort and search key, with the owner id in these low bits.
_ID_BITS = 38
_ID_MASK = (1 << _ID_BITS) - 1


def find_top_overlaps(
    postings: DataFrame, k: int, barred: DataFrame | None = None
) -> DataFrame:
    """Return each seed's top `k` matches by score as `(owner, seq, other, score)`.

    `postings` has one row per `owner` and `item`, with a positive integer `weight` and the owner's
    `is_seed` flag. The score is the sum of the seed's weights over shared items; ties go to the
    smaller `other`. `barred` lists `(owner, other)` pairs to exclude. A seed is its own best match
    unless that pair is excluded.
    """
    postings = stage(postings)
    num_postings, num_seed_postings = postings.selectExpr(
        "count(*)", "count_if(is_seed)"
    ).first()
    num_blocks = max(MIN_BLOCKS, math.ceil(num_seed_postings / POSTINGS_PER_BLOCK))
    num_shards = max(MIN_SHARDS, math.ceil(num_postings / POSTINGS_PER_SHARD))
    ids = stage(number_rows(postings.select("owner").distinct(), [], ["owner"]))
    owner_salting = Salting.measure(postings, ["owner"])

    def encode_ids(df: DataFrame, column: str) -> DataFrame:
        joined = owner_salting.join(df, ids.toDF(column, "_id"), [column])
        return joined.drop(column).withColumnRenamed("_id", column)

    def shard_expr(column: str) -> str:
        # Hash partitioning spreads a seed's strong matches across shards, so each can stop early.
        return f"pmod(xxhash64({column}), {num_shards}) AS shard"

    def search_cogroup(queries: pa.Table, posting_lists: pa.Table) -> pa.Table:
        results = np.hstack(
            [np.empty((3, 0), np.int64), *_search_shard(queries, posting_lists, k)]
        )
        return pa.table(list(results), ["owner", "other", "score"])

    postings = stage(encode_ids(postings, "owner"))
    block_expr = f"owner % {num_blocks} AS block"
    seeds = postings.filter("is_seed").selectExpr(
        block_expr, "owner", "item", "bigint(weight) AS weight"
    )
    sharded = postings.selectExpr("item", "owner", shard_expr("owner"))
    posting_lists = summarize(sharded, ["item", "shard"], holders="collect_list(owner)")
    posting_lists = posting_lists.join(seeds.select("item", "block").distinct(), "item")
    # Re-alias the columns so Spark can disambiguate them from the seed columns.
    posting_lists = posting_lists.toDF(*posting_lists.columns)
    if barred is None:
        barred = postings.selectExpr("owner", "owner AS other").limit(0)
    else:
        barred = encode_ids(
            encode_ids(barred.select("owner", "other"), "owner"), "other"
        )
    matches = seeds.selectExpr("*", f"explode(sequence(0L, {num_shards - 1})) AS shard")
    queries = _meet(matches, barred.selectExpr("*", block_expr, shard_expr("other")))
    cogrouped = queries.groupBy("block", "shard").cogroup(
        posting_lists.groupBy("block", "shard")
    )
    scores = stage(
        cogrouped.applyInArrow(
            search_cogroup, "owner bigint, other bigint, score bigint"
        )
    )
    top_pairs = top_k(scores, ["owner"], [desc("score"), "other"], k)
    top_pairs = Salting.measure(scores, ["other"]).join(
        top_pairs, ids.toDF("_other", "other"), ["other"]
    )
    return top_pairs.join(ids.toDF("_owner", "owner"), "owner").selectExpr(
        "_owner AS owner", "seq", "_other AS other", "score"
    )


def _meet(matches: DataFrame, barred: DataFrame) -> DataFrame:
    """Union the seed items and excluded pairs into the query input for each shard."""
    return union_all([matches, barred]).select(
        "block", "shard", "owner", "item", "weight", "other"
    )


def _search_shard(
    queries: pa.Table, posting_lists: pa.Table, k: int
) -> Iterator[np.ndarray]:
    """Yield `(owner, other, score)` arrays of the top pairs for one block and one shard."""
    if not len(posting_lists) or k < 1:
        return
    lengths = pc.list_value_length(posting_lists["holders"]).to_numpy().astype(np.int64)
    posting_keys = np.repeat(np.arange(len(posting_lists)) << _ID_BITS, lengths)
    posting_keys |= pc.list_flatten(posting_lists["holders"]).to_numpy()
    posting_keys.sort()
    exclusions = queries.filter(pc.is_valid(queries["other"]))
    queries = queries.append_column(
        "list", pc.index_in(queries["item"], posting_lists["item"].combine_chunks())
    )
    queries = queries.select(["owner", "list", "weight"]).drop_null().sort_by("owner")
    owners, seeds = np.unique(queries["owner"].to_numpy(), return_inverse=True)
    exclusions = exclusions.filter(pc.is_in(exclusions["owner"], pa.array(owners)))
    excluded_keys = (
        owners.searchsorted(exclusions["owner"].to_numpy()) << _ID_BITS
        | exclusions["other"].to_numpy()
    )
    excluded_keys.sort()

    items = queries["list"].to_numpy()
    weights = queries["weight"].to_numpy()
    starts = np.cumsum(lengths) - lengths
    pending = np.stack([seeds, items, weights, starts[items], lengths[items]])
    depth = INITIAL_DEPTH
    while pending.size:
        is_complete = np.zeros(len(owners), bool)
        seed_starts = _find_run_starts(pending[0])
        batch_ids = (
            np.cumsum(np.minimum(pending[-1], depth))[seed_starts] // PAIRS_PER_BATCH
        )
        for batch in np.split(
            pending, seed_starts[_find_run_starts(batch_ids)[1:]], axis=1
        ):
            completed_seeds, (seed, other, score) = _read(
                batch, posting_keys, excluded_keys, depth, k
            )
            is_complete[completed_seeds] = True
            yield np.stack([owners[seed], other, score])[:, is_complete[seed]]
        pending = pending[:, ~is_complete[pending[0]]]
        depth = depth * DEPTH_GROWTH_FACTOR


def _read(
    searching: np.ndarray, held: np.ndarray, barred: np.ndarray, depth: int, k: int
) -> tuple[np.ndarray, tuple[np.ndarray, ...]]:
    """Scan to `depth` and return the completed seeds and the top pairs' `(seed, other, score)`.

    An unseen candidate can reach `max_unseen_score` only if it appears in the unscanned remainder
    of every truncated posting list.
    """
    seed, item, weight, start, length = searching
    seeds, seed = np.unique(seed, return_inverse=True)
    seed_starts = _find_run_starts(seed)
    is_truncated = length > depth
    scan_length = np.minimum(length, depth)
    max_unseen_score = np.add.reduceat(weight * is_truncated, seed_starts)
    num_truncated = np.add.reduceat(is_truncated, seed_starts)
    min_unseen_id = np.maximum.reduceat(
        (held[start + depth * is_truncated] & _ID_MASK) * is_truncated, seed_starts
    )

    query_idx, positions = _expand_ranges(start, scan_length)
    pair_keys = seeds[seed][query_idx] << _ID_BITS | held[positions] & _ID_MASK
    order = np.argsort(pair_keys, kind="stable")
    pair_keys = pair_keys[order]
    query_idx = query_idx[order]
    pair_starts = _find_run_starts(pair_keys)
    lower_bound = np.add.reduceat(weight[query_idx], pair_starts)
    base_score = np.add.reduceat((weight * ~is_truncated)[query_idx], pair_starts)
    pairs = (
        seed[query_idx[pair_starts]],
        pair_keys[pair_starts] & _ID_MASK,
        lower_bound,
        base_score,
    )
    allowed_idx = np.flatnonzero(~_isin_sorted(barred, pair_keys[pair_starts]))
    owner, other, lower_bound, base_score = (column[allowed_idx] for column in pairs)

    _, kth_score, _ = _select_top_k_pairs(owner, other, lower_bound, len(seeds), k)
    is_candidate = base_score + max_unseen_score[owner] >= kth_score[owner]
    num_lookups = np.bincount(owner[is_candidate], minlength=len(seeds)) * num_truncated
    within_budget = num_lookups <= LOOKUPS_PER_READ * np.add.reduceat(
        scan_length, seed_starts
    )
    candidate_idx = np.flatnonzero(is_candidate & within_budget[owner])
    owner = owner[candidate_idx]
    other = other[candidate_idx]
    score = base_score[candidate_idx]
    pair_idx, positions = _expand_ranges(
        (np.cumsum(num_truncated) - num_truncated)[owner], num_truncated[owner]
    )
    query_idx = np.flatnonzero(is_truncated)[positions]
    is_match = _isin_sorted(held, item[query_idx] << _ID_BITS | other[pair_idx])
    np.add.at(score, pair_idx[is_match], weight[query_idx[is_match]])

    top_idx, kth_score, kth_other = _select_top_k_pairs(
        owner, other, score, len(seeds), k
    )
    is_complete = within_budget & (
        (max_unseen_score == 0)
        | (kth_score > max_unseen_score)
        | (kth_score == max_unseen_score) & (kth_other < min_unseen_id)
    )
    return seeds[is_complete], (seeds[owner[top_idx]], other[top_idx], score[top_idx])


def _select_top_k_pairs(
    owner: np.ndarray, other: np.ndarray, score: np.ndarray, num_owners: int, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices of each owner's top `k` pairs, and its k-th `score` and `other`.

    Pairs must be sorted by `(owner, other)`. The k-th values are 0 if there are fewer than `k`.
    """
    order = np.lexsort((-score, owner))
    counts = np.bincount(owner, minlength=num_owners)
    rank = np.arange(len(order)) - (np.cumsum(counts) - counts)[owner]
    kth_idx, (kth_score, kth_other) = order[rank == k - 1], np.zeros(
        (2, num_owners), np.int64
    )
    kth_score[owner[kth_idx]], kth_other[owner[kth_idx]] = (
        score[kth_idx],
        other[kth_idx],
    )
    return order[rank < k], kth_score, kth_other


def _find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(np.append(True, values[1:] != values[:-1]))


def _expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ranges into parallel arrays of range indices and values."""
    range_idx = np.repeat(np.arange(len(lengths)), lengths)
    return (
        range_idx,
        np.arange(len(range_idx)) + (starts - np.cumsum(lengths) + lengths)[range_idx],
    )


def _isin_sorted(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    if not len(sorted_values):
        return np.zeros(len(targets), bool)
    return (
        sorted_values.take(sorted_values.searchsorted(targets), mode="clip") == targets
    )
