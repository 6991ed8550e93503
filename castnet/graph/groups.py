"""Performer grouping: connected components, k-core decomposition and community detection."""

from pyspark.sql import DataFrame

from castnet.graph.network import (
    STEPS_PER_CHECKPOINT,
    Network,
    iterate_with_checkpoints,
)
from castnet.operators.reduce import summarize, union_all
from castnet.operators.skew import salted_join
from castnet.sources.scratch import checkpoint, stage

# The largest h such that h performers have a degree of at least h, from the degree histogram.
_H_INDEX = """aggregate(
    sort_array(collect_list(struct(degree, performers)), false),
    struct(0L AS seen, 0L AS h),
    (sofar, x) -> struct(
        sofar.seen + x.performers AS seen,
        greatest(sofar.h, least(x.degree, sofar.seen + x.performers)) AS h)).h"""

# `support[i]` counts the neighbours whose core estimate exceeds i. Apply the deltas in `changes`
# and keep the levels that still have more than i supporting neighbours.
_SUPPORT = """filter(
    transform(support, (n, i) -> aggregate(changes, n, (sum, c) -> sum + if(c.core > i, c.net, 0))),
    (n, i) -> n > i)"""


def network_components(network: Network) -> DataFrame:
    """Find connected components and return `(slug, component, component_size)`.

    Each component is identified by its smallest slug. Every vertex takes the label with the
    minimum hash within a few hops, each cluster is contracted to a vertex, and the algorithm
    recurses on the much smaller graph. Hashing shrinks even a path graph by a constant factor,
    so the number of passes is logarithmic in its length.
    """
    return _name_groups(_label_components(network, depth=0), "component")


def network_cores(network: Network) -> DataFrame:
    """Compute the k-core decomposition and return `(slug, degree, core_number)`.

    Starting from an upper bound, each vertex repeatedly takes the h-index of its neighbours'
    estimates, which converges to the core numbers (Montresor et al., 2013). Only changes are sent,
    and they are pre-aggregated by value to keep the collected lists short for hubs.
    """
    return network.on_integers(_compute_core_numbers)


def label_communities(network: Network, iterations: int = 10) -> DataFrame:
    """Return `(slug, community, community_size)` using weighted, synchronous label propagation."""
    labels = network.on_integers(_propagate_labels, iterations, also=["label"])
    return _name_groups(labels, "community", by="label")


def modularity_communities(network: Network, tolerance: float = 0.001) -> DataFrame:
    """Detect communities by greedy modularity optimisation.

    Returns `(slug, community, community_size, modularity)`, with each community identified by
    its smallest slug.

    Communities are initialised by label propagation. Each pass merges pairs that are each other's
    best match; the pairs are disjoint, so their gains are additive. Iteration stops once a pass
    would gain at most `tolerance`, at which point no single merge can gain more either.
    """
    communities = _name_groups(
        network.on_integers(_merge_communities, tolerance), "community"
    )
    return communities.select("slug", "community", "community_size", "modularity")


def _label_components(network: Network, depth: int) -> DataFrame:
    """Return `(slug, label)`, where vertices share a label if and only if they are connected."""

    def step(labels: DataFrame) -> DataFrame:
        min_hash_label = f"min(struct(xxhash64({depth}, label), label)).label"
        return summarize(messenger.send(labels), ["slug"], label=min_hash_label)

    with network.messenger(network.arcs_and_loops) as messenger:
        initial_labels = network.performers.selectExpr("slug", "slug AS label")
        labels = iterate_with_checkpoints(step, initial_labels, STEPS_PER_CHECKPOINT)
    cut_edges = network.with_ends(network.ties, labels).filter("at_src != at_dst")
    contracted = Network.from_ties(
        cut_edges.selectExpr("at_src.label AS src", "at_dst.label AS dst", "weight")
    )
    if contracted.links.isEmpty():
        return labels
    return _relabel(labels, _label_components(contracted, depth + 1))


def _compute_core_numbers(network: Network) -> DataFrame:
    def step(state: DataFrame, changed: DataFrame) -> DataFrame:
        messages = messenger.send(
            changed.selectExpr("slug", "previous", "size(support) AS now")
        )
        deltas = messages.selectExpr(
            "slug", "stack(2, previous, -1, now, 1) AS (core, sign)"
        )
        net_deltas = summarize(
            union_all([deltas, state]), ["slug", "support", "core"], net="sum(sign)"
        )
        updates = summarize(
            net_deltas,
            ["slug"],
            support="any_value(support, true)",
            changes="collect_list(if(core > 0, struct(core, net), NULL))",
        )
        return updates.selectExpr(
            "slug",
            "size(support) AS previous",
            f"if(size(changes) > 0, {_SUPPORT}, support) AS support",
        )

    degrees = checkpoint(network.degrees)
    core_bound = (
        summarize(degrees, ["degree"], performers="count(*)")
        .selectExpr(_H_INDEX)
        .first()[0]
    )
    state = degrees.selectExpr(
        "slug",
        "0 AS previous",
        f"array_repeat(0L, int(least(degree, {core_bound}))) AS support",
    )
    with network.messenger() as messenger:
        while not (changed := state.filter("size(support) != previous")).isEmpty():
            state = checkpoint(step(state, changed))
    return degrees.join(state, "slug").selectExpr(
        "slug", "degree", "size(support) AS core_number"
    )


def _propagate_labels(network: Network, iterations: int) -> DataFrame:
    """Return `(slug, label)`. Each vertex votes for its own label with its maximum edge weight."""
    self_loops = summarize(
        network.arcs_and_loops, ["src"], weight="max(if(src = dst, 1, weight))"
    ).selectExpr("src", "src AS dst", "weight")

    def step(labels: DataFrame) -> DataFrame:
        votes = summarize(
            messenger.send(labels), ["slug", "label"], votes="sum(weight)"
        )
        return summarize(votes, ["slug"], label="min(struct(-votes, label)).label")

    with network.messenger(network.arcs.unionByName(self_loops)) as messenger:
        return iterate_with_checkpoints(
            step, network.performers.selectExpr("slug", "slug AS label"), iterations
        )


def _merge_communities(network: Network, tolerance: float) -> DataFrame:
    """Merge communities until convergence and return `(slug, label, modularity)`."""
    labels = _propagate_labels(network, iterations=10)
    total_weight = network.ties.selectExpr("coalesce(sum(weight), 1)").first()[0]
    communities = _contract_network(network, network.ties, labels)
    label_mappings = [labels]
    while True:
        merges = checkpoint(_find_best_merges(communities, total_weight))
        if merges.selectExpr("coalesce(sum(gain), 0)").first()[0] <= tolerance:
            break
        label_mappings.append(merges.drop("gain"))
        communities = _contract_network(
            communities, communities.links, label_mappings[-1]
        )

    modularity_expr = f"coalesce(sum(inside / {total_weight} - pow(volume / {2 * total_weight}, 2)), 0)"
    modularity = _compute_volumes(communities).selectExpr(modularity_expr).first()[0]
    final_labels = label_mappings.pop()
    while label_mappings:
        final_labels = _relabel(label_mappings.pop(), final_labels)
    return final_labels.selectExpr("*", f"{modularity!r}D AS modularity")


def _contract_network(network: Network, links: DataFrame, labels: DataFrame) -> Network:
    """Contract each community to a vertex whose self-loop holds its internal edge weight."""
    endpoint_labels = "at_src.label, at_dst.label"
    community_edges = network.with_ends(links, labels).selectExpr(
        f"least({endpoint_labels}) AS src",
        f"greatest({endpoint_labels}) AS dst",
        "weight",
    )
    return Network(
        stage(summarize(community_edges, ["src", "dst"], weight="sum(weight)"))
    )


def _compute_volumes(communities: Network) -> DataFrame:
    """Return `(slug, volume, inside)`: each community's total strength and internal edge weight."""
    endpoints = communities.links.selectExpr(
        "explode(array(src, dst)) AS slug", "src = dst AS loop", "weight"
    )
    return summarize(
        endpoints, ["slug"], volume="sum(weight)", inside="sum(if(loop, weight, 0)) / 2"
    )


def _find_best_merges(communities: Network, total_weight: int) -> DataFrame:
    """Return `(slug, label, gain)` with each community's label after the next merge pass.

    A merge's modularity gain is recorded only on the absorbed community.
    """
    volumes = _compute_volumes(communities).select("slug", "volume")
    gain_expr = f"weight / {total_weight} - at_src.volume / {total_weight} * (at_dst.volume / {total_weight}) / 2"
    candidates = communities.with_ends(communities.links, volumes).selectExpr(
        "explode(array(src, dst)) AS slug",
        f"struct(if(src = dst, 0, {gain_expr}) AS gain, src, dst) AS tie",
    )
    best_edges = summarize(candidates, ["slug"], tie="max(tie)")
    slugs_by_edge = summarize(best_edges, ["tie"], slugs="collect_list(slug)")
    is_absorbed = "size(slugs) = 2 AND tie.gain > 0 AND slug = tie.dst"
    return slugs_by_edge.selectExpr("*", "explode(slugs) AS slug").selectExpr(
        "slug",
        f"if({is_absorbed}, tie.src, slug) AS label",
        f"if({is_absorbed}, tie.gain, 0) AS gain",
    )


def _relabel(labels: DataFrame, label_mapping: DataFrame) -> DataFrame:
    """Map labels through `label_mapping (slug, label)`, leaving unmatched labels unchanged."""
    joined = salted_join(
        labels, label_mapping.toDF("label", "renamed"), ["label"], "left"
    )
    return joined.selectExpr("slug", "coalesce(renamed, label) AS label")


def _name_groups(labels: DataFrame, output_col: str, by: str = "slug") -> DataFrame:
    """Replace `label` with `output_col`, the group's minimum `by` value, and add the group size."""
    labels = checkpoint(labels)
    groups = summarize(
        labels,
        ["label"],
        **{output_col: f"min({by})", f"{output_col}_size": "count(*)"},
    )
    return salted_join(labels, groups, ["label"]).drop("label")
