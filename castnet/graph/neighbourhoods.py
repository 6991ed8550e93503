"""Neighbourhood metrics, similarity and recommendations for performers and videos."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from castnet.graph.network import Network
from castnet.operators.ordered import number_rows, top_k
from castnet.operators.overlap import find_top_overlaps
from castnet.operators.reduce import summarize, union_all
from castnet.operators.skew import Salting, salted_join
from castnet.sources.scratch import checkpoint

# Approximate bucket size used when intersecting adjacency lists.
PIECE_SIZE = 4096
# Cost of joining a row that carries an adjacency list, relative to an ordinary row.
LIST_FAN_OUT = 16
# Tolerance that prevents floating-point error from filtering out valid candidate pairs.
EPSILON = 1e-9


def network_summary(network: Network, profile_types: DataFrame) -> DataFrame:
    """Return a single row of network size, density and assortativity metrics.

    `assortativity` is the degree correlation between edge endpoints. `same_type_share` is the
    fraction of edges whose endpoints have the same `profile_type` in `profile_types`, among edges
    where both types are non-null.
    """
    vertices = network.degrees.join(profile_types, "slug", "left")
    vertices = checkpoint(vertices.select("slug", "degree", "profile_type"))
    arcs = network.with_ends(network.arcs, vertices).select("at_src", "at_dst")
    return summarize(
        union_all([vertices, arcs]),
        [],
        performers="count(degree)",
        tie_count="count(at_src) div 2",
        isolated="count_if(degree = 0)",
        density="try_divide(count(at_src), double(count(degree)) * (count(degree) - 1))",
        max_degree="max(degree)",
        assortativity="try_divide(covar_pop(at_src.degree, at_dst.degree), var_pop(at_src.degree))",
        same_type_share="avg(int(at_src.profile_type = at_dst.profile_type))",
    )


def network_triangles(network: Network) -> DataFrame:
    """Count triangles per performer and return `(slug, degree, triangles, clustering)`.

    Each edge is oriented towards its higher-degree endpoint, which bounds out-degree by
    sqrt(2 * edges). Each triangle is then found once, by intersecting two adjacency lists.
    """
    vertices, edges = _rank_by_degree(network)
    adjacency = checkpoint(summarize(edges, ["low"], above="collect_list(high)"))
    wedges = adjacency.filter("size(above) > 1").selectExpr(
        "*", "explode(above) AS middle"
    )
    joined = salted_join(
        wedges, adjacency.toDF("middle", "further"), ["middle"], fan_out=LIST_FAN_OUT
    )
    triangle_vertices = (
        joined.selectExpr("low", "middle", "array_intersect(above, further) AS tops")
        .selectExpr(
            "size(tops) AS found",
            "posexplode_outer(array(low, middle) || tops) AS (place, id)",
        )
        .filter("found > 0")
    )
    counts = summarize(
        triangle_vertices, ["id"], triangles="sum(if(place < 2, found, 1))"
    )
    return vertices.join(counts, "id", "left").selectExpr(
        "slug",
        "degree",
        "coalesce(triangles, 0) AS triangles",
        "coalesce(try_divide(2 * triangles, double(degree) * (degree - 1)), 0) AS clustering",
    )


def similar_performers(
    network: Network, min_jaccard: float = 0.5, min_common: int = 3
) -> DataFrame:
    """Find all performer pairs whose neighbour sets meet both similarity thresholds.

    Returns `(src, dst, common_partners, jaccard, is_tied)`.

    With neighbours sorted by ascending degree, two similar lists must have overlapping prefixes
    (prefix filtering; Xiao et al., 2008). Joining only on prefixes avoids generating candidates
    from a shared hub alone.
    """
    vertices, edges = _rank_by_degree(network)
    arcs = edges.selectExpr(
        "stack(2, low, low_degree, high, high, high_degree, low) AS (id, n, partner)"
    )
    arcs = checkpoint(
        number_rows(arcs.filter(f"n >= {min_common}"), ["id"], ["partner"])
    )
    candidates = checkpoint(_find_prefix_candidates(arcs, min_jaccard, min_common))
    similar = _count_common_partners(candidates, arcs).selectExpr(
        "*", "common_partners / (a_n + b_n - common_partners) AS jaccard"
    )
    similar = similar.filter(
        f"common_partners >= {min_common} AND jaccard >= {min_jaccard!r}D"
    )
    for side in "ab":
        slug_lookup = vertices.selectExpr(f"id AS {side}", f"slug AS {side}_slug")
        similar = Salting.measure(candidates, [side]).join(similar, slug_lookup, [side])
    return similar.selectExpr(
        "least(a_slug, b_slug) AS src",
        "greatest(a_slug, b_slug) AS dst",
        "common_partners",
        "jaccard",
        "is_tied",
    )


def suggested_partners(network: Network, k: int = 5, min_weight: int = 2) -> DataFrame:
    """Recommend the top `k` non-adjacent performers for each performer by common neighbour count.

    Returns `(slug, seq, candidate, mutual_partners)`. Only edges with at least `min_weight` shared
    videos contribute to the count.
    """
    strong_arcs = network.arcs.filter(f"weight >= {min_weight}").selectExpr(
        "src AS owner", "dst AS item", "1 AS weight", "true AS is_seed"
    )
    excluded_pairs = network.arcs_and_loops.selectExpr("src AS owner", "dst AS other")
    return find_top_overlaps(strong_arcs, k, excluded_pairs).toDF(
        "slug", "seq", "candidate", "mutual_partners"
    )


def related_videos(casts: DataFrame, seeds: DataFrame, k: int = 10) -> DataFrame:
    """Find the top `k` videos by number of performers shared with each seed `url`.

    Returns `(seed_url, seq, url, score)`. Videos with identical casts have identical scores, so
    seeds are deduplicated by cast and only the first `k + 1` videos per cast are candidates.
    """
    seed_urls = seeds.selectExpr("url", "true AS is_seed").distinct()
    videos = checkpoint(
        casts.filter("size(members) > 0").join(seed_urls, "url", "left")
    )
    unique_seeds = checkpoint(
        summarize(videos.filter("is_seed"), ["members"], owner="min(url)")
    )
    candidates = top_k(videos, ["members"], ["url"], k + 1).selectExpr(
        "members", "url AS owner"
    )
    owners = summarize(
        union_all([candidates, unique_seeds.selectExpr("*", "true AS is_seed")]),
        ["members", "owner"],
        is_seed="count(is_seed) > 0",
    )
    owner_items = owners.selectExpr(
        "owner", "explode(members) AS item", "1 AS weight", "is_seed"
    )
    scores_by_cast = (
        find_top_overlaps(owner_items, k + 1).join(unique_seeds, "owner").drop("seq")
    )
    matches = salted_join(
        videos.filter("is_seed"), scores_by_cast, ["members"], fan_out=k + 1
    )
    top_matches = top_k(
        matches.filter("other != url"), ["url"], [desc("score"), "other"], k
    )
    return top_matches.selectExpr(
        "url AS seed_url", "seq", "other AS url", "int(score) AS score"
    )


def _rank_by_degree(network: Network) -> tuple[DataFrame, DataFrame]:
    """Return vertices with an `id` ordered by degree, and edges from `low` id to `high` id."""
    by_degree = network.degrees.select("slug", "degree").orderBy("degree", "slug")
    vertices = checkpoint(
        by_degree.withColumn("id", expr("monotonically_increasing_id()"))
    )
    edges = network.with_ends(network.ties, vertices).selectExpr(
        "least(at_src.id, at_dst.id) AS low",
        "greatest(at_src.id, at_dst.id) AS high",
        "least(at_src.degree, at_dst.degree) AS low_degree",
        "greatest(at_src.degree, at_dst.degree) AS high_degree",
    )
    return vertices, edges


def _find_prefix_candidates(
    arcs: DataFrame, min_jaccard: float, min_common: int
) -> DataFrame:
    """Return pairs `(a, a_n, b, b_n)` that pass the prefix filter, with degrees `a_n <= b_n`."""
    # Two similar lists share at least this fraction of their combined length.
    overlap_ratio = min_jaccard / (1 + min_jaccard) - EPSILON

    def get_prefixes(side: str, min_fraction: float) -> DataFrame:
        prefix_arcs = arcs.filter(
            f"n - number + 1 >= greatest({min_common}, {min_fraction!r}D * n)"
        )
        return prefix_arcs.selectExpr(
            "partner",
            f"id AS {side}",
            f"n AS {side}_n",
            f"n - number + 1 AS {side}_left",
        )

    shorter = get_prefixes("a", 2 * overlap_ratio)
    longer = get_prefixes("b", min_jaccard - EPSILON)
    matches = salted_join(longer, shorter, ["partner"], fan_out=LIST_FAN_OUT)
    candidates = matches.filter(
        f"a < b AND least(a_left, b_left) >= {overlap_ratio!r}D * (a_n + b_n)"
    )
    return candidates.select("a", "a_n", "b", "b_n").distinct()


def _count_common_partners(candidates: DataFrame, arcs: DataFrame) -> DataFrame:
    """Add `common_partners` and `is_tied` by intersecting adjacency lists bucket by bucket.

    Each list is hashed into a power-of-two number of buckets, so each bucket of the longer list
    joins to only one bucket of the shorter list.
    """

    def build_bucket_count_expr(length_col: str) -> str:
        return f"shiftleft(1, int(ceil(log2(ceil({length_col} / {PIECE_SIZE})))))"

    bucketed_arcs = arcs.selectExpr(
        "id", "partner", f"pmod(hash(partner), {build_bucket_count_expr('n')}) AS piece"
    )
    adjacency = summarize(
        bucketed_arcs, ["id", "piece"], partners="collect_list(partner)"
    )
    bucket_pairs = candidates.selectExpr(
        "*", f"explode(sequence(0, {build_bucket_count_expr('b_n')} - 1)) AS b_piece"
    ).selectExpr("*", f"b_piece % {build_bucket_count_expr('a_n')} AS a_piece")
    saltings = {
        side: Salting.measure(bucket_pairs, [side, f"{side}_piece"], LIST_FAN_OUT)
        for side in "ab"
    }
    for side, salting in saltings.items():
        join_keys = [side, f"{side}_piece"]
        bucket_pairs = salting.join(
            bucket_pairs,
            adjacency.toDF(*join_keys, f"{side}_partners"),
            join_keys,
            "left",
        )
    return summarize(
        bucket_pairs,
        candidates.columns,
        common_partners="sum(array_size(array_intersect(a_partners, b_partners)))",
        is_tied="bool_or(array_contains(b_partners, a) IS TRUE)",
    )
