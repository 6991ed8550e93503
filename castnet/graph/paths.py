"""Multi-source breadth-first search (BFS) for distances and shortest paths."""

from pyspark.sql import DataFrame

from castnet.graph.network import Messenger, Network, iterate_with_checkpoints
from castnet.operators.ordered import number_rows
from castnet.operators.reduce import summarize, union_all
from castnet.operators.skew import prefilter_by_keys, salted_join
from castnet.sources.scratch import checkpoint

WORD_BITS = 64

_FROM_ORIGIN = "getbit(bits, bit) = 1"


def search(
    messenger: Messenger, origins: DataFrame, max_hops: int | None = None
) -> DataFrame:
    """Run a multi-source BFS and return `(slug, batch, bits, hops)`.

    `origins (slug, batch, bits)` assigns each origin in a batch one bit of a bitmask, so a single
    message covers the whole batch. In the result, `bits` marks the origins that first reach `slug`
    at distance `hops`. Edges are undirected, so any previously visited neighbour is in one of the
    last two frontiers and no full visited set is needed.
    """
    new_bits_expr = "bit_or(if(known, 0, bits)) & ~bit_or(if(known, bits, 0))"
    frontier = checkpoint(origins.select("slug", "batch", "bits"))
    recent_frontiers = []
    levels = []
    while True:
        levels.append(frontier.selectExpr("*", f"{len(levels)} AS hops"))
        if (max_hops is not None and len(levels) > max_hops) or frontier.isEmpty():
            return union_all(levels)
        recent_frontiers = [
            *recent_frontiers[-1:],
            frontier.selectExpr("*", "true AS known"),
        ]
        messages = union_all([messenger.send(frontier), *recent_frontiers])
        reached = summarize(messages, ["slug", "batch"], bits=new_bits_expr)
        frontier = checkpoint(reached.filter("bits != 0"))


def connection_distances(network: Network, requests: DataFrame) -> DataFrame:
    """Return `(request_id, slug, hops)` for performers within `max_hops` of each `from_slug`."""
    queries = _with_origin_numbers(
        network, requests.select("request_id", "from_slug", "max_hops")
    )
    with network.messenger() as messenger:
        levels = _search_from_origins(messenger, queries)
    distances = (
        levels.selectExpr("*", f"explode(sequence(0, {WORD_BITS - 1})) AS bit")
        .filter(_FROM_ORIGIN)
        .select("batch", "bit", "slug", "hops")
    )
    request_distances = salted_join(distances, queries, ["batch", "bit"])
    return request_distances.filter("max_hops IS NULL OR hops <= max_hops").select(
        "request_id", "slug", "hops"
    )


def connection_paths(casts: DataFrame, requests: DataFrame) -> DataFrame:
    """Return a shortest path per request as `(request_id, status, hops, chain_slugs, via_videos)`.

    The status is `connected`, `unreachable` within `max_hops`, or `unknown` if `from_slug` or
    `to_slug` is not in the network. Among equal-length paths, smaller slugs and URLs are preferred.
    """
    casts = checkpoint(casts)
    network = Network.from_casts(casts)
    targets = network.performers.selectExpr("slug AS to_slug")
    queries = requests.select("from_slug", "to_slug", "max_hops").distinct()
    queries = _with_origin_numbers(network, salted_join(queries, targets, ["to_slug"]))
    join_keys = ["from_slug", "to_slug"]
    pairs = queries.drop("max_hops").distinct()
    with network.messenger(network.arcs_and_loops) as messenger:
        paths = _trace_shortest_paths(
            network, messenger, pairs, _search_from_origins(messenger, queries)
        )

    known_pairs = pairs.selectExpr(*join_keys, "true AS is_known")
    known_pairs = known_pairs.join(_with_videos(paths, casts), join_keys, "left")
    hops_expr = "size(chain) - 1"
    is_connected = (
        f"chain IS NOT NULL AND (max_hops IS NULL OR {hops_expr} <= max_hops)"
    )
    return salted_join(requests, known_pairs, join_keys, "left").selectExpr(
        "request_id",
        f"CASE WHEN {is_connected} THEN 'connected' WHEN is_known THEN 'unreachable' "
        "ELSE 'unknown' END AS status",
        f"if({is_connected}, {hops_expr}, NULL) AS hops",
        f"if({is_connected}, chain, NULL) AS chain_slugs",
        f"if({is_connected}, videos, NULL) AS via_videos",
    )


def _with_origin_numbers(network: Network, requests: DataFrame) -> DataFrame:
    """Keep requests whose `from_slug` is in the network and add that origin's `batch` and `bit`."""
    origins = requests.select("from_slug").distinct()
    origins = origins.join(
        network.performers.selectExpr("slug AS from_slug"), "from_slug"
    )
    numbered = number_rows(origins, [], ["from_slug"]).selectExpr(
        "from_slug",
        f"number div {WORD_BITS} AS batch",
        f"int(number % {WORD_BITS}) AS bit",
    )
    return checkpoint(salted_join(requests, numbered, ["from_slug"]))


def _search_from_origins(messenger: Messenger, queries: DataFrame) -> DataFrame:
    """Run BFS from the query origins up to the largest `max_hops`, or unbounded if any is null."""
    max_hops = queries.selectExpr(
        "if(bool_or(max_hops IS NULL), NULL, max(max_hops))"
    ).first()[0]
    origins = queries.selectExpr(
        "from_slug AS slug", "batch", "shiftleft(1L, bit) AS bits"
    )
    return search(messenger, origins.distinct(), max_hops)


def _trace_shortest_paths(
    network: Network, messenger: Messenger, pairs: DataFrame, levels: DataFrame
) -> DataFrame:
    """Reconstruct paths by backtracking from each `to_slug` via the neighbour nearest the origin.

    `messenger` must include self-loops so completed paths are retained while longer ones finish.
    """

    def step(paths: DataFrame) -> DataFrame:
        neighbours = network.hubs.join(
            messenger.send(paths), levels, ["slug"], also_on=["batch"]
        )
        next_path_expr = "if(slug = sender, chain, array(slug) || chain) AS chain"
        best_paths = summarize(
            neighbours.filter(_FROM_ORIGIN),
            pairs.columns,
            chain=f"min(struct(hops, {next_path_expr})).chain",
        )
        return best_paths.selectExpr("*", "chain[0] AS slug")

    targets = pairs.selectExpr("*", "to_slug AS slug", "array(to_slug) AS chain")
    targets = checkpoint(targets.join(levels, ["slug", "batch"]).filter(_FROM_ORIGIN))
    max_path_length = targets.selectExpr("coalesce(max(hops), 0)").first()[0]
    paths = iterate_with_checkpoints(
        step, targets.drop("hops", "bits"), max_path_length
    )
    return paths.select("from_slug", "to_slug", "chain")


def _with_videos(paths: DataFrame, casts: DataFrame) -> DataFrame:
    """Add `videos`: for each edge in `chain`, the smallest URL of a video with both performers."""
    path_edges = paths.selectExpr("*", "posexplode(chain) AS (step, src)").selectExpr(
        "*", "get(chain, step + 1) AS dst"
    )
    src_matches = prefilter_by_keys(
        casts.selectExpr("*", "explode(members) AS src"), "src", path_edges, "src"
    )
    edge_matches = prefilter_by_keys(
        src_matches.selectExpr("url", "src", "explode(members) AS dst"),
        "dst",
        path_edges,
        "dst",
    )
    edge_videos = summarize(edge_matches, ["src", "dst"], url="min(url)")
    return summarize(
        salted_join(path_edges, edge_videos, ["src", "dst"], "left"),
        paths.columns,
        videos="array_compact(sort_array(collect_list(struct(step, url))).url)",
    )
