"""Random-walk scores: PageRank, and video search by personalised PageRank."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from castnet.graph.network import Network, iterate_with_checkpoints, unrolled_array
from castnet.operators.ordered import number_rows, top_k
from castnet.operators.reduce import summarize, union_all
from castnet.operators.skew import salted_join
from castnet.sources.scratch import checkpoint, stage

# Number of seeds batched into one row, so they share every join and shuffle.
SEEDS_PER_ROW = 16


def network_centrality(
    network: Network, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return `(slug, degree, strength, pagerank)`, using edge-weighted PageRank."""
    return network.on_integers(_compute_pagerank, iterations, damping)


def _compute_pagerank(network: Network, iterations: int, damping: float) -> DataFrame:
    """Compute PageRank by power iteration.

    Isolated nodes redistribute their score uniformly. Each has only the `base` score that every
    node receives, which is derived from its previous value and needs no extra pass.
    """
    degrees = checkpoint(network.degrees)
    num_nodes, num_isolated = degrees.selectExpr(
        "greatest(count(*), 1)", "count_if(degree = 0)"
    ).first()
    base_expr = (
        f"({1 - damping!r}D + {damping * num_isolated!r}D * max(base)) / {num_nodes}"
    )

    def update_scores(scores: DataFrame) -> DataFrame:
        return summarize(
            messenger.send(scores),
            ["slug"],
            strength="sum(weight)",
            base=base_expr,
            pagerank=f"{base_expr} + {damping!r}D * sum(weight * pagerank / greatest(strength, 1))",
        )

    isolated_loops = degrees.filter("degree = 0").selectExpr(
        "slug AS src", "slug AS dst", "0L AS weight"
    )
    initial_scores = degrees.selectExpr(
        "*", f"1D / {num_nodes} AS base", f"1D / {num_nodes} AS pagerank"
    )
    with network.messenger(network.arcs.unionByName(isolated_loops)) as messenger:
        scores = iterate_with_checkpoints(update_scores, initial_scores, iterations)
    return degrees.join(scores.select("slug", "pagerank"), "slug")


def network_video_search(
    casts: DataFrame,
    seeds: DataFrame,
    k: int = 20,
    iterations: int = 10,
    damping: float = 0.85,
) -> DataFrame:
    """Return the top `k` videos for each seed `slug` as `(from_slug, seq, url, score)`.

    A video's score is the sum of its cast's PageRank, personalised to the seed. Videos featuring
    the seed are excluded.
    """
    casts = checkpoint(casts)
    network = Network.from_casts(casts)
    connected_nodes = network.degrees.filter("degree > 0").select("slug", "strength")
    seed_ids = number_rows(
        connected_nodes.join(seeds.select("slug").distinct(), "slug"), [], ["slug"]
    )
    seed_ids = checkpoint(seed_ids.selectExpr("slug", "number - 1 AS seed"))
    num_batches = max(1, math.ceil(seed_ids.count() / SEEDS_PER_ROW))
    slots = seed_ids.selectExpr(
        "slug",
        f"int(seed div {SEEDS_PER_ROW}) AS batch",
        f"seed % {SEEDS_PER_ROW} AS slot",
    )
    one_hot_expr = (
        f"{unrolled_array('if(slot = {i}, 1D, 0D)', SEEDS_PER_ROW)} AS scores"
    )
    restarts = checkpoint(
        slots.selectExpr("*", one_hot_expr, f"{1 - damping!r}D AS share")
    )

    def update_scores(state: DataFrame) -> DataFrame:
        return summarize(
            union_all([messenger.send(state.drop("slot", "share")), restarts]),
            ["slug", "batch"],
            scores=unrolled_array("sum(share * scores[{i}])", SEEDS_PER_ROW),
            slot="max(slot)",
        )

    # Each edge stores its share of the source's score, so only visited nodes need a state row.
    arcs = network.hubs.join(
        network.arcs, connected_nodes.toDF("src", "strength"), ["src"]
    )
    arcs = stage(
        arcs.selectExpr("src", "dst", f"{damping!r}D * weight / strength AS share")
    )
    with network.messenger(arcs) as messenger:
        scores = iterate_with_checkpoints(update_scores, restarts, iterations)

    # A seed in the cast contributes -inf, which excludes the video for that seed.
    credits = casts.selectExpr("url", "explode(members) AS slug")
    videos = summarize(
        salted_join(credits, scores, ["slug"], fan_out=num_batches),
        ["url", "batch"],
        scores=unrolled_array(
            "sum(if(slot = {i}, double('-inf'), scores[{i}]))", SEEDS_PER_ROW
        ),
    )
    candidates = (
        videos.selectExpr("url", "batch", "posexplode(scores) AS (slot, score)")
        .filter("score > 0")
        .selectExpr(f"bigint(batch) * {SEEDS_PER_ROW} + slot AS seed", "url", "score")
    )
    top_videos = top_k(candidates, ["seed"], [desc("score"), "url"], k)
    return top_videos.join(seed_ids, "seed").selectExpr(
        "slug AS from_slug", "seq", "url", "score"
    )
