"""Test the network jobs against reference graph algorithms and on edge-case topologies."""

import math
import random
from collections import Counter
from itertools import combinations, pairwise
from pathlib import Path

import pytest

from castnet.graph import estimates, groups, neighbourhoods, paths
from castnet.graph.network import Messenger, Network
from castnet.plans import network as jobs
from castnet.sources import scratch
from tests.naive import network as naive
from tests.naive.basics import group_by, table
from tests.support import (
    assert_rows_equal,
    make_input_df,
    collect_rows,
    collect_sorted_tuples,
)


@pytest.fixture
def casts(data_dir):
    return naive.read_casts(data_dir)


@pytest.fixture
def network(casts):
    return naive.build_network(casts.values())


def build(spark, all_casts):
    """Build a Spark network and an in-memory reference network from the same casts."""
    casts_df = spark.createDataFrame(
        [(sorted(cast),) for cast in all_casts], "members array<string>"
    )
    return Network.from_casts(casts_df), naive.build_network(all_casts)


def make_hub_casts():
    rng = random.Random(5)
    slugs = [f"p{i}" for i in range(1200)]
    pairs = [{slug, rng.choice(slugs)} for slug in slugs * 4]
    return pairs + [{"hub", slug} for slug in slugs[::2]] + [{"alone"}]


def build_group_rows(labels, group_col):
    sizes = Counter(labels.values())
    return [
        {"slug": slug, group_col: label, f"{group_col}_size": sizes[label]}
        for slug, label in labels.items()
    ]


def is_within_max_hops(request, hops):
    return request["max_hops"] is None or hops <= request["max_hops"]


def check_closeness(result, network):
    actual = dict(collect_sorted_tuples(result))
    assert actual.keys() == network.keys()
    errors = []
    for slug, estimate in actual.items():
        harmonic_sum = sum(
            1 / hops for hops in naive.bfs_distances(network, slug).values() if hops
        )
        assert 0 <= estimate <= (1 if network[slug] else 0)
        errors.append(abs(estimate - harmonic_sum / (len(network) - 1)))
    assert max(errors) <= 0.05
    assert sum(error > 0.02 for error in errors) <= 0.01 * len(errors)


def check_betweenness(result, network):
    actual = dict(collect_sorted_tuples(result))
    exact = naive.betweenness(network)
    assert actual.keys() == exact.keys()
    assert all(
        actual[slug] >= 0 if value else actual[slug] == 0
        for slug, value in exact.items()
    )
    errors = [(abs(actual[slug] - value), value) for slug, value in exact.items()]
    assert max(errors)[0] <= 0.05
    assert sum(error > 0.01 + 0.2 * value for error, value in errors) <= 0.01 * len(
        errors
    )


def check_separation(result, network):
    distance_counts = Counter(
        hops for slug in network for hops in naive.bfs_distances(network, slug).values()
    )
    rows = collect_sorted_tuples(result)
    assert [row[0] for row in rows] == list(range(1, 11))
    assert all(previous[1] <= current[1] for previous, current in pairwise(rows))
    for hops, estimate, total_pairs in rows:
        exact = sum(distance_counts[distance] for distance in range(1, hops + 1)) / 2
        assert abs(estimate - exact) <= max(2, 0.1 * exact)
        assert estimate <= total_pairs == math.comb(len(network), 2)


def test_centrality(spark, data_dir, network):
    expected = [
        {
            "slug": slug,
            "degree": len(network[slug]),
            "strength": network[slug].total(),
            "pagerank": score,
        }
        for slug, score in naive.pagerank(network).items()
    ]
    assert_rows_equal(jobs.network_centrality(spark, data_dir), expected)


def test_connected_components(spark, data_dir, network):
    expected = build_group_rows(naive.connected_components(network), "component")
    assert_rows_equal(jobs.network_components(spark, data_dir), expected)


def test_k_core_decomposition(spark, data_dir, network):
    expected = [
        {"slug": slug, "degree": len(network[slug]), "core_number": core_number}
        for slug, core_number in naive.core_numbers(network).items()
    ]
    assert_rows_equal(jobs.network_cores(spark, data_dir), expected)


def test_label_propagation_communities(spark, data_dir, network):
    expected = build_group_rows(naive.propagate_labels(network), "community")
    assert_rows_equal(jobs.network_label_communities(spark, data_dir), expected)


def test_modularity_communities(spark, data_dir, network):
    result_df = jobs.network_modularity_communities(spark, data_dir)
    labels = dict(collect_sorted_tuples(result_df, "slug", "community"))
    modularity, max_merge_gain = naive.modularity(network, labels)
    assert_rows_equal(
        result_df,
        [
            row | {"modularity": modularity}
            for row in build_group_rows(labels, "community")
        ],
    )
    assert labels.keys() == network.keys()
    component_by_slug = naive.connected_components(network)
    for community, members in group_by(labels, labels.get).items():
        assert community == min(members)
        assert len({component_by_slug[slug] for slug in members}) == 1
    assert (
        modularity
        >= naive.modularity(network, naive.propagate_labels(network))[0] - 1e-12
    )
    assert max_merge_gain <= 0.001


def test_shortest_path_distances(spark, data_dir, network):
    expected = [
        request | {"slug": slug, "hops": hops}
        for request in table(data_dir, "connection_requests")
        if request["from_slug"] in network
        for slug, hops in naive.bfs_distances(network, request["from_slug"]).items()
        if is_within_max_hops(request, hops)
    ]
    assert_rows_equal(jobs.connection_distances(spark, data_dir), expected)


def test_shortest_paths(spark, data_dir, network, casts):
    requests = sorted(
        table(data_dir, "connection_requests"), key=lambda row: row["request_id"]
    )
    rows = collect_sorted_tuples(jobs.connection_paths(spark, data_dir))
    for request, (request_id, *actual) in zip(requests, rows, strict=True):
        assert request_id == request["request_id"]
        source = request["from_slug"]
        target = request["to_slug"]
        if source not in network or target not in network:
            assert actual == ["unknown", None, None, None]
            continue
        min_hops = naive.bfs_distances(network, source).get(target)
        if min_hops is None or not is_within_max_hops(request, min_hops):
            assert actual == ["unreachable", None, None, None]
            continue
        status, hops, path, video_urls = actual
        assert (status, hops, len(video_urls)) == ("connected", min_hops, min_hops)
        assert (path[0], path[-1]) == (source, target)
        assert all(
            {*edge} <= casts[url]
            for edge, url in zip(pairwise(path), video_urls, strict=True)
        )


def test_video_search(spark, data_dir, network, casts):
    rows_by_seed = group_by(
        collect_sorted_tuples(jobs.network_video_search(spark, data_dir)),
        lambda row: row[0],
    )
    seeds = {
        request["from_slug"] for request in table(data_dir, "connection_requests")
    } & {*network}
    assert rows_by_seed.keys() <= seeds
    for seed in seeds:
        ranks = naive.personalized_pagerank(network, seed)
        scores = {
            url: sum(map(ranks.get, cast))
            for url, cast in casts.items()
            if seed not in cast
        }
        top_scores = sorted(filter(None, scores.values()), reverse=True)[:20]
        rows = rows_by_seed.get(seed, [])
        assert [seq for _, seq, _, _ in rows] == list(range(1, len(top_scores) + 1))
        assert [score for *_, score in rows] == pytest.approx(top_scores)
        assert [
            scores[url] for url in dict.fromkeys(row[2] for row in rows)
        ] == pytest.approx(top_scores)


def test_closeness(spark, data_dir, network):
    check_closeness(jobs.approx_closeness(spark, data_dir), network)


def test_betweenness(spark, data_dir, network):
    check_betweenness(jobs.approx_betweenness(spark, data_dir), network)


def test_separation(spark, data_dir, network):
    check_separation(jobs.approx_separation(spark, data_dir), network)


@pytest.mark.parametrize(
    ("estimate", "check"),
    [
        (estimates.approx_closeness, check_closeness),
        (estimates.approx_betweenness, check_betweenness),
        (estimates.approx_separation, check_separation),
    ],
)
def test_estimates_within_tolerance_on_hub_network(spark, estimate, check):
    rng = random.Random(1)
    slugs = [f"p{i}" for i in range(1500)]
    pairs = [{slug, rng.choice(slugs)} for slug in slugs * 2]
    spark_network, network = build(
        spark, pairs + [{"hub", slug} for slug in slugs[::3]]
    )
    check(estimate(spark_network), network)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_estimates_within_tolerance_on_small_cliques_and_tree(spark, seed):
    clique_casts = [
        {f"g{clique}-{member}" for member in range(4)} for clique in range(500)
    ]
    tree_casts = [{f"p{i}", f"p{i // 9}"} for i in range(1, 700)]
    spark_network, network = build(spark, clique_casts + tree_casts)
    check_separation(estimates.approx_separation(spark_network, seed=seed), network)
    check_closeness(estimates.approx_closeness(spark_network, seed=seed), network)
    check_betweenness(estimates.approx_betweenness(spark_network, seed=seed), network)


def test_separation_within_tolerance_with_register_collisions(
    cluster_like, monkeypatch
):
    monkeypatch.setattr("castnet.graph.tiles.MAX_BLOCK_ROWS", 4000)
    star_edges_df = cluster_like.range(3, 30_000).selectExpr(
        "id % 3 AS src", "id AS dst", "1 AS weight"
    )
    result_df = estimates.approx_separation(
        Network.from_ties(star_edges_df), max_hops=2, sketch_bits=10
    )
    expected = [29_997, 3 * math.comb(10_000, 2)]
    assert [row[1] for row in collect_sorted_tuples(result_df)] == pytest.approx(
        expected, rel=0.05
    )


def test_closeness_cleans_up_intermediate_sketches(spark):
    edges_df = spark.range(12_000).selectExpr(
        "id % 4000 AS src", "pmod(xxhash64(id), 4000) AS dst", "1 AS weight"
    )
    spark_network = Network.from_ties(edges_df)
    scratch_dir = Path(scratch.get_shared_folder(spark).removeprefix("file:"))
    existing_dirs = {*scratch_dir.iterdir()}
    result_df = estimates.approx_closeness(spark_network)
    new_files = [
        file
        for new_dir in {*scratch_dir.iterdir()} - existing_dirs
        for file in new_dir.glob("*.parquet")
    ]
    assert 0 < sum(file.stat().st_size for file in new_files) < 1e6
    assert result_df.filter("closeness > 0").count() == 4000


def test_batched_sketch_propagation_is_exact_on_small_networks(
    cluster_like, monkeypatch
):
    monkeypatch.setattr("castnet.graph.tiles.MIN_BYTES_TO_RELEASE", 0)
    path_casts = [set(pair) for pair in pairwise(["hub", "t1", "t2", "t3", "t4"])]
    spark_network, network = build(
        cluster_like, make_hub_casts() + path_casts + [{"x", "y"}]
    )
    distance_histograms = {
        slug: Counter(naive.bfs_distances(network, slug).values()) for slug in network
    }
    expected_closeness = {
        slug: sum(count / hops for hops, count in histogram.items() if hops)
        / (len(network) - 1)
        for slug, histogram in distance_histograms.items()
    }
    assert dict(
        collect_sorted_tuples(estimates.approx_closeness(spark_network))
    ) == pytest.approx(expected_closeness)
    one_hop_pairs, two_hop_pairs = (
        sum(histogram[hops] for histogram in distance_histograms.values()) // 2
        for hops in (1, 2)
    )
    separation_df = estimates.approx_separation(spark_network, max_hops=2)
    assert collect_sorted_tuples(separation_df, "hops", "pairs_within") == [
        (1, one_hop_pairs),
        (2, one_hop_pairs + two_hop_pairs),
    ]


def test_relay_deletes_only_its_own_checkpoints(spark):
    initial_df = scratch.stage(spark.range(1))
    scratch_dir = Path(scratch.get_shared_folder(spark).removeprefix("file:"))
    existing_dirs = {*scratch_dir.iterdir()}
    state_df = initial_df
    with scratch.Relay(spark) as relay:
        for _ in range(3):
            state_df = relay.stage(state_df.selectExpr("id + 1 AS id"))
            assert len({*scratch_dir.iterdir()} - existing_dirs) == 1
        assert collect_sorted_tuples(state_df) == [(3,)]
    assert {*scratch_dir.iterdir()} <= existing_dirs
    assert collect_sorted_tuples(initial_df) == [(0,)]


@pytest.mark.parametrize("slugs", ["", "ab"])
def test_closeness_is_zero_without_edges(spark, slugs):
    spark_network, _ = build(spark, [{slug} for slug in slugs])
    assert collect_sorted_tuples(estimates.approx_closeness(spark_network)) == [
        (slug, 0) for slug in slugs
    ]


@pytest.mark.parametrize("slugs", ["", "ab"])
def test_betweenness_is_zero_without_edges(spark, slugs):
    spark_network, _ = build(spark, [{slug} for slug in slugs])
    assert collect_sorted_tuples(estimates.approx_betweenness(spark_network)) == [
        (slug, 0) for slug in slugs
    ]


def test_k_core_sends_updates_only_from_changed_vertices_on_path_graph(
    spark, monkeypatch
):
    original_send, sender_counts = Messenger.send, []

    def counting_send(self, state):
        sender_counts.append(state.count())
        return original_send(self, state)

    monkeypatch.setattr(Messenger, "send", counting_send)
    spark_network, _ = build(spark, [{f"p{i}", f"p{i + 1}"} for i in range(19)])
    assert {
        *collect_sorted_tuples(groups.network_cores(spark_network), "core_number")
    } == {(1,)}
    assert sender_counts == [20] + [2] * 9


def test_long_path_graph_is_single_component(spark):
    slugs = [f"p{i:04}" for i in range(2000)]
    spark_network, _ = build(spark, [set(pair) for pair in pairwise(slugs)])
    result_df = groups.network_components(spark_network)
    assert collect_sorted_tuples(result_df) == [(slug, "p0000", 2000) for slug in slugs]


def test_network_merges_edges_in_either_direction(spark):
    edges_df = spark.createDataFrame(
        [("b", "a", 1), ("a", "b", 2), ("c", "c", 9)], ["src", "dst", "weight"]
    )
    spark_network = Network.from_ties(
        edges_df, spark.createDataFrame([("d",)], ["slug"])
    )
    assert collect_sorted_tuples(spark_network.ties) == [("a", "b", 3)]
    assert collect_sorted_tuples(spark_network.degrees) == [
        ("a", 1, 3),
        ("b", 1, 3),
        ("c", 0, 0),
        ("d", 0, 0),
    ]


def test_distances_when_source_count_exceeds_bitmask_width(spark):
    spark_network, network = build(spark, [{f"p{i}", f"p{i // 6}"} for i in range(150)])
    requests = [{"request_id": i, "from_slug": f"p{i}"} for i in range(150)]
    result_df = paths.connection_distances(
        spark_network, make_input_df(spark, "connection_requests", requests)
    )
    assert collect_sorted_tuples(result_df) == sorted(
        (i, slug, hops)
        for i in range(150)
        for slug, hops in naive.bfs_distances(network, f"p{i}").items()
    )


@pytest.mark.parametrize(("min_jaccard", "min_common"), [(0.5, 3), (0.2, 1), (1.0, 2)])
def test_jaccard_similarity_is_exact_with_chunked_adjacency_lists(
    cluster_like, monkeypatch, min_jaccard, min_common
):
    monkeypatch.setattr(neighbourhoods, "PIECE_SIZE", 3)
    rng = random.Random(2)
    all_casts = [{f"p{rng.randrange(i, i + 8)}" for _ in range(4)} for i in range(40)]
    all_casts += [
        {f"fan{i}", f"hub{hub_id}"} for i in range(9) for hub_id in range(2 + i % 3)
    ]
    spark_network, network = build(cluster_like, all_casts)
    expected = []
    for src, dst in combinations(sorted(network), 2):
        intersection_size = len({*network[src]} & {*network[dst]})
        union_size = len({*network[src], *network[dst]})
        if (
            intersection_size >= min_common
            and intersection_size / union_size >= min_jaccard
        ):
            expected.append(
                (
                    src,
                    dst,
                    intersection_size,
                    intersection_size / union_size,
                    dst in network[src],
                )
            )
    result_df = neighbourhoods.similar_performers(
        spark_network, min_jaccard, min_common
    )
    assert expected and collect_sorted_tuples(result_df) == expected


def test_assortativity_of_a_regular_network_is_undefined(spark):
    spark_network, _ = build(spark, [{"a", "b", "c"}])
    empty_profile_types_df = spark.createDataFrame(
        [], "slug string, profile_type string"
    )
    [summary] = collect_rows(
        neighbourhoods.network_summary(spark_network, empty_profile_types_df)
    )
    assert (
        summary["density"],
        summary["assortativity"],
        summary["same_type_share"],
    ) == (1, None, None)
