"""Approximate all-pairs graph metrics, using the same algorithms regardless of graph size.

Closeness and separation propagate each performer's cardinality sketch along the edges (Boldi et
al., 2011). Betweenness runs a full breadth-first search from sampled origins, with the sample size
determined by the error tolerance.
"""

import math
import random
from itertools import accumulate
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from castnet.graph.network import Network
from castnet.graph.tiles import ROWS_PER_BATCH, Tiling, gains_in, pack_tile
from castnet.operators.ordered import number_rows
from castnet.operators.reduce import summarize, union_all
from castnet.sources.scratch import checkpoint

# 2**13 registers give a standard error of 1.1% at any cardinality.
SKETCH_BITS = 13
# Each register is one byte: 255 minus the bucket index of its rank, or 0 if empty. These are the
# buckets' lower bounds. The first buckets hold one rank each, then each is 10% wider than the last.
# A rank is approximated by its bucket's midpoint.
_BUCKET_BOUNDS = np.unique(np.floor(1.1 ** np.arange(300)).astype(np.int64))[:256]
_BUCKET_MIDPOINTS = np.append(
    0, (_BUCKET_BOUNDS[:-1] + _BUCKET_BOUNDS[1:] - 1)[::-1] / 2
)


def approx_closeness(
    network: Network, sketch_bits: int = SKETCH_BITS, seed: int = 0
) -> DataFrame:
    """Estimate harmonic closeness centrality, returning `(slug, closeness)`.

    Closeness is the mean of 1 / distance over all other performers; unreachable ones contribute 0.
    """
    positions_df, reached_df = _estimate_neighbourhood_sizes(network, sketch_bits, seed)
    harmonic_sums_df = summarize(
        reached_df, ["block", "row"], nearness="sum(reached / hops)"
    )
    num_others = max(network.performers.count() - 1, 1)
    return positions_df.join(harmonic_sums_df, ["block", "row"], "left").selectExpr(
        "slug", f"least(coalesce(nearness, 0) / {num_others}, 1) AS closeness"
    )


def approx_separation(
    network: Network, max_hops: int = 10, sketch_bits: int = SKETCH_BITS, seed: int = 0
) -> DataFrame:
    """Estimate the number of performer pairs within each distance from 1 to `max_hops`.

    Returns `(hops, pairs_within, all_pairs)`.
    """
    _, reached_df = _estimate_neighbourhood_sizes(network, sketch_bits, seed, max_hops)
    reached_by_hop = dict(
        summarize(reached_df, ["hops"], reached="sum(reached)").collect()
    )
    running_totals = accumulate(
        reached_by_hop.get(hops, 0) for hops in range(1, max_hops + 1)
    )
    all_pairs = math.comb(network.performers.count(), 2)
    rows = [
        (hops, min(total // 2, all_pairs), all_pairs)
        for hops, total in enumerate(running_totals, 1)
    ]
    schema = "hops int, pairs_within bigint, all_pairs bigint"
    return network.links.sparkSession.createDataFrame(rows, schema)


def approx_betweenness(
    network: Network,
    error: float = 0.01,
    relative_error: float = 0.2,
    confidence: float = 0.95,
    seed: int = 0,
) -> DataFrame:
    """Estimate betweenness centrality, returning `(slug, betweenness)`.

    A performer's betweenness is the mean fraction of shortest paths between other performers that
    pass through it. Runs Brandes's algorithm (2001) from sampled origins: a forward pass counts
    shortest paths, then a backward pass accumulates each performer's dependencies.

    A single origin estimates a betweenness b with a variance of at most b. The sample is sized to
    stay within `error + relative_error * b` at the given `confidence` for the worst-case b, which
    is `error / relative_error`. Few performers can be near that value, and the guarantee is
    stronger for all others.
    """
    z_score = NormalDist().inv_cdf((1 + confidence) / 2)
    sample_size = math.ceil(z_score**2 / (4 * error * relative_error))
    origins_df, weight = _sample_origins(network, sample_size, seed)
    with Tiling(network, origins_df.count(), np.float64) as tiling:
        dependency_dfs = _accumulate_dependencies(
            tiling, _count_shortest_paths(tiling, origins_df)
        )
    num_nodes = tiling.size
    contributions_df = union_all(
        [tiling.places.selectExpr("*", "0D AS share"), *dependency_dfs]
    )
    betweenness = f"least({weight!r}D * sum(share) / {max((num_nodes - 1) * (num_nodes - 2), 1)}D, 1)"
    scores_df = summarize(contributions_df, ["block", "row"], betweenness=betweenness)
    return tiling.places.join(scores_df, ["block", "row"]).select("slug", "betweenness")


def _estimate_neighbourhood_sizes(
    network: Network, sketch_bits: int, seed: int, max_hops: float = math.inf
) -> tuple[DataFrame, DataFrame]:
    """Estimate how many new performers each performer reaches at each hop.

    Returns two DataFrames: `(slug, block, row)` positions and `(block, row, hops, reached)` counts.

    A sketch represents the neighbourhood within a given number of hops. Performers are assigned to
    registers round-robin in random order, and a performer's rank is its round number. Each register
    stores the minimum rank it has seen in the neighbourhood. The ratio of non-empty registers
    (`hits`) to trials (`turns`) estimates the fraction of all performers in the neighbourhood, and
    is exact when every performer has its own register. Only changed strips are propagated.
    """
    num_nodes = max(network.performers.count(), 1)
    num_registers = min(1 << sketch_bits, num_nodes)
    sort_keys = [expr(f"xxhash64({int(seed)}L, slug)"), "slug"]
    bounds_sql = ", ".join(
        f"{bound}L"
        for bound in _BUCKET_BOUNDS[
            _BUCKET_BOUNDS <= math.ceil(num_nodes / num_registers)
        ]
    )
    bucket_index = f"size(filter(array({bounds_sql}), start -> start <= (number - 1) div {num_registers} + 1)) - 1"
    initial_sketches_df = number_rows(
        network.performers.select("slug"), [], sort_keys
    ).selectExpr(
        "slug",
        f"(number - 1) % {num_registers} AS `column`",
        f"255 - ({bucket_index}) AS value",
    )

    def sum_registers(sketches: np.ndarray) -> np.ndarray:
        # Look up registers in pairs. Each total packs the hit count into the low 10 bits and twice
        # the rank sum into the higher bits.
        byte_lookup = (2 * _BUCKET_MIDPOINTS).astype(np.int64) << 10 | (
            _BUCKET_MIDPOINTS > 0
        )
        pair_lookup = np.add.outer(byte_lookup, byte_lookup).ravel()
        totals = np.zeros(len(sketches), np.int64)
        for offset in range(0, len(sketches), ROWS_PER_BATCH):
            batch = slice(offset, offset + ROWS_PER_BATCH)
            totals[batch] = pair_lookup.take(sketches[batch].view(np.uint16)).sum(
                axis=1
            )
        return totals

    def aggregate_strips(key: tuple, strips: pa.Table) -> pa.Table:
        hits = np.zeros(tile_height, np.int64)
        rank_sums = np.zeros(tile_height)
        for rows, deltas in map(gains_in, strips["gains"].to_pylist()):
            hits[rows] += deltas & 1023
            rank_sums[rows] += (deltas >> 10) / 2
        rows = np.flatnonzero((hits != 0) | (rank_sums != 0))
        block, hops = (pa.repeat(value, len(rows)) for value in key)
        return pa.table(
            {
                "block": block,
                "row": rows,
                "hops": hops,
                "hits": hits[rows],
                "turns": rank_sums[rows],
            }
        )

    with Tiling(network, num_registers, np.uint8) as tiling:
        deltas_df = tiling.spread_maxima(initial_sketches_df, sum_registers, max_hops)
    tile_height = tiling.shape[0]

    midpoints_sql = ", ".join(f"{midpoint}D" for midpoint in _BUCKET_MIDPOINTS)
    initial_counts_df = initial_sketches_df.join(tiling.places, "slug").selectExpr(
        "block",
        "row",
        "0 AS hops",
        "1L AS hits",
        f"array({midpoints_sql})[value] AS turns",
    )
    # Group each block's strips while still packed, so that only their sums are shuffled as rows.
    hop_deltas_df = deltas_df.groupBy("block", "hops").applyInArrow(
        aggregate_strips, "block int, row bigint, hops int, hits bigint, turns double"
    )
    return tiling.places, _estimate_reached_per_hop(
        initial_counts_df.unionByName(hop_deltas_df), num_nodes, num_registers
    )


def _estimate_reached_per_hop(
    counts_df: DataFrame, num_nodes: int, num_registers: int
) -> DataFrame:
    """Estimate `(block, row, hops, reached)` from each sketch's per-hop `hits` and `turns` deltas."""
    window = "OVER (PARTITION BY block, row ORDER BY hops)"
    hits = f"sum(hits) {window}"
    # An empty register counts as one failed trial for every performer assigned to it.
    trials = f"sum(turns) {window} + ({num_registers} - {hits}) * {num_nodes / num_registers!r}D"
    return (
        counts_df.selectExpr(
            "*", f"bigint(rint({num_nodes}D * {hits} / ({trials}))) AS estimate"
        )
        .selectExpr("*", f"max(estimate) {window} AS within")
        .selectExpr("block", "row", "hops", f"within - lag(within) {window} AS reached")
        .filter("hops > 0")
    )


def _has_updates(tiles_df: DataFrame) -> bool:
    return not tiles_df.filter("news IS NOT NULL").isEmpty()


def _sample_origins(
    network: Network, sample_size: int, seed: int
) -> tuple[DataFrame, float]:
    """Return a systematic sample of non-isolated performers as `(slug, column)`, and its weight.

    The weight is the number of performers each origin represents. Performers are sorted by two-hop
    reach so that the few adjacent to a hub are sampled proportionally.
    """
    degrees_df = network.degrees.selectExpr("slug AS src", "degree")
    neighbours_df = network.hubs.join(network.arcs, degrees_df, ["src"])
    reach_df = summarize(
        neighbours_df.withColumnRenamed("dst", "slug"), ["slug"], reach="sum(degree)"
    )
    ranked_df = number_rows(
        reach_df, [], ["reach", expr(f"xxhash64({int(seed)}L, slug)"), "slug"]
    )
    interval = max(ranked_df.count() / sample_size, 1.0)
    position = f"(number + {random.Random(seed).random() * interval!r}D)"
    sample_df = ranked_df.selectExpr(
        "*", f"floor(({position} - 1) / {interval!r}D) AS draw"
    ).filter(f"floor({position} / {interval!r}D) > draw")
    return checkpoint(sample_df.selectExpr("slug", "draw AS `column`")), interval


def _count_shortest_paths(tiling: Tiling, origins_df: DataFrame) -> list[DataFrame]:
    """Count shortest paths by breadth-first search, returning one DataFrame of tiles per level.

    `news` holds the number of shortest paths from each origin at that distance. `state` marks the
    origins that have visited each performer so far.
    """

    def expand_frontier(
        rows: np.ndarray, path_counts: np.ndarray, visited: np.ndarray
    ) -> dict:
        np.putmask(path_counts, (visited > 0)[rows], 0)
        visited[rows] += path_counts > 0
        return {"news": pack_tile(path_counts, rows), "state": pack_tile(visited)}

    initial_df = tiling.tiles_of(origins_df.selectExpr("*", "1D AS value"))
    level_df = initial_df.selectExpr("*", "news AS state")
    level_dfs = []
    while _has_updates(level_df):
        level_dfs.append(level_df)
        level_df = tiling.step(
            level_df,
            np.add,
            level_df,
            expand_frontier,
            "news array<binary>, state array<binary>",
        )
    return level_dfs


def _accumulate_dependencies(
    tiling: Tiling, level_dfs: list[DataFrame]
) -> list[DataFrame]:
    """Run the backward pass of Brandes's algorithm, returning `(block, row, share)` per level.

    `share` is a performer's dependency: its share of the shortest paths that continue past it.
    Each performer sums contributions from the next deeper level and propagates them back along
    every shortest path that leads to it.
    """

    def propagate_dependencies(
        rows: np.ndarray, incoming: np.ndarray, path_counts: np.ndarray
    ) -> dict:
        in_level = path_counts > 0
        np.putmask(incoming, ~in_level[rows], 0)
        dependency = np.einsum("ij,ij->i", path_counts[rows], incoming)
        outgoing = np.reciprocal(path_counts, out=path_counts, where=in_level)
        outgoing[rows] += incoming
        return {
            "news": pack_tile(outgoing),
            "row": rows[dependency != 0],
            "share": dependency[dependency != 0],
        }

    fields = "news array<binary>, row array<bigint>, share array<double>"
    dependency_dfs, successors_df = [], None
    for level_df in reversed(level_dfs[1:]):
        path_counts_df = level_df.selectExpr("block", "strip", "news AS state")
        messages_df = level_df.limit(0) if successors_df is None else successors_df
        successors_df = tiling.step(
            messages_df, np.add, path_counts_df, propagate_dependencies, fields
        )
        dependency_dfs.append(
            successors_df.selectExpr("block", "inline(arrays_zip(row, share))")
        )
    return dependency_dfs
