"""Test the generic operators against naive equivalents on skewed data with one hot key."""

import random
from collections import Counter
from itertools import accumulate, combinations

import pytest
from pyspark.sql.functions import desc

from castnet.operators import ordered, overlap
from castnet.operators.clean import filter_complete, filter_incomplete, normalize_counts
from castnet.operators.ordered import (
    OrderedGroups,
    explode_range,
    top_k,
    top_k_by_depth,
)
from castnet.operators.pairs import count_cooccurrences
from castnet.operators.skew import prefilter_by_keys, salted_join
from tests.naive.basics import group_by
from tests.support import make_input_df, collect_sorted_tuples


@pytest.fixture
def skewed(cluster_like):
    key_expr = "CASE WHEN id % 3 > 0 THEN 'hot' WHEN id % 5 > 0 THEN string(id % 70) END AS key"
    return cluster_like.range(3000, numPartitions=4).selectExpr(key_expr, "id")


def max_partition_fraction(df, partition_expr="spark_partition_id()"):
    sizes = Counter(collect_sorted_tuples(df.selectExpr(partition_expr)))
    return max(sizes.values()) / sizes.total()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, how):
    rows = [("hot", 1), ("hot", 2), ("3", 3), ("absent", 4), (None, 5)]
    lookup_df = skewed.sparkSession.createDataFrame(rows, "key string, value int")
    assert collect_sorted_tuples(
        salted_join(skewed, lookup_df, ["key"], how)
    ) == collect_sorted_tuples(skewed.join(lookup_df, "key", how))


def test_salted_join_distributes_hot_key_across_partitions(skewed):
    counts_df = skewed.groupBy("key").count()
    assert max_partition_fraction(skewed.join(counts_df, "key")) > 0.66
    assert max_partition_fraction(salted_join(skewed, counts_df, ["key"])) < 0.33


def test_salted_join_matches_int_and_bigint_keys(cluster_like):
    skewed_df = cluster_like.range(500).selectExpr("int(id % 2) AS key", "id")
    lookup_df = cluster_like.createDataFrame([(1,), (2**40,)], "key bigint")
    assert salted_join(skewed_df, lookup_df, ["key"]).count() == 250


def test_salted_join_rejects_full_outer_join(skewed):
    with pytest.raises(ValueError, match="cannot be 'full'"):
        salted_join(skewed, skewed, ["key"], "full")


def test_prefilter_by_keys_keeps_matching_rows(skewed):
    keys_df = skewed.sparkSession.createDataFrame(
        [("3",), ("3",), ("absent",)], "name string"
    )
    assert collect_sorted_tuples(
        prefilter_by_keys(skewed, "key", keys_df, "name")
    ) == collect_sorted_tuples(skewed.filter("key = '3'"))


def test_running_aggregates_span_range_partitions(skewed):
    groups = OrderedGroups.of(skewed, ["key"], [desc("id")])
    result = groups.running("total", "sum", "id").running(
        "previous", "min", "id", inclusive=False
    )
    expected = []
    for key, rows in group_by(
        collect_sorted_tuples(skewed), lambda row: row[0]
    ).items():
        ids = [row[1] for row in reversed(rows)]
        expected += [(key, *row) for row in zip(ids, accumulate(ids), [None, *ids])][
            ::-1
        ]
    assert collect_sorted_tuples(result.rows()) == expected
    assert max_partition_fraction(groups.ranged, "_range") < 0.33


@pytest.mark.parametrize("k", [3, 700])
def test_top_k_below_and_above_the_window_limit(skewed, k):
    groups = group_by(collect_sorted_tuples(skewed), lambda row: row[0]).values()
    expected = [(*row, seq) for rows in groups for seq, row in enumerate(rows[:k], 1)]
    assert collect_sorted_tuples(top_k(skewed, ["key"], ["id"], k)) == expected
    assert collect_sorted_tuples(top_k(skewed, [], ["id"], k), "id", "seq") == [
        (n, n + 1) for n in range(k)
    ]


@pytest.mark.parametrize("rebalance", [False, True])
def test_explode_range_handles_any_length(spark, rebalance):
    bounds = [(1, 9000), (5, 4), (-3, -3), (2**31 - 2, 2**31 - 1)]
    df = spark.createDataFrame([*bounds, (1, None)], "low int, high int")
    expected = sorted(
        (low, high, n) for low, high in bounds for n in range(low, high + 1)
    )
    assert (
        collect_sorted_tuples(explode_range(df, "low", "high", "n", rebalance))
        == expected
    )


def test_count_cooccurrences_handles_arrays_exceeding_tile_size(spark):
    arrays = [list(range(150)), list(range(150)), list(range(60, 200, 2)), [7], []]
    df = spark.createDataFrame(
        [(values,) for values in [*arrays, None]], "members array<int>"
    )
    expected = Counter(pair for values in arrays for pair in combinations(values, 2))
    actual = collect_sorted_tuples(count_cooccurrences(df, "members"))
    assert actual == sorted((*pair, count) for pair, count in expected.items())


@pytest.mark.parametrize("with_barred", [False, True])
def test_top_overlaps_are_exact_with_many_hubs(cluster_like, with_barred):
    rng = random.Random(3)
    hubs = range(6)
    owners = range(10 * overlap.INITIAL_DEPTH)
    item_weights = {
        owner: {
            item: rng.randint(1, 3)
            for item in [h for h in hubs if rng.random() < 0.5]
            + rng.sample(range(9, 300), 2)
        }
        for owner in owners
    }
    seeds = owners[::3]
    excluded_pairs = (
        {(s, other) for s in seeds for other in range(s % 90)} if with_barred else set()
    )
    expected = []
    for seed in seeds:
        scores = {
            o: sum(
                w for item, w in item_weights[seed].items() if item in item_weights[o]
            )
            for o in owners
        }
        ranked = sorted(
            (-s, o) for o, s in scores.items() if s and (seed, o) not in excluded_pairs
        )
        expected += [
            (seed, seq, other, -s) for seq, (s, other) in enumerate(ranked[:7], 1)
        ]

    owner_items_df = cluster_like.createDataFrame(
        [
            (o, item, weight, o in seeds)
            for o in owners
            for item, weight in item_weights[o].items()
        ],
        "owner int, item int, weight int, is_seed boolean",
    )
    excluded_df = cluster_like.createDataFrame(
        sorted(excluded_pairs), "owner int, other int"
    )
    assert (
        collect_sorted_tuples(
            overlap.find_top_overlaps(
                owner_items_df, 7, excluded_df if with_barred else None
            )
        )
        == expected
    )


def test_top_overlaps_join_size_scales_linearly_with_owners(spark, monkeypatch):
    original_meet = overlap._meet
    join_row_counts = Counter()

    def meet_spy(matches_df, excluded_df):
        join_row_counts[num_owners] += matches_df.count()
        return original_meet(matches_df, excluded_df)

    monkeypatch.setattr(overlap, "_meet", meet_spy)
    for num_owners in (1500, 3000):
        # Each owner has six of the eight hub items, plus an item shared with exactly one other owner.
        items_expr = "array_except(sequence(0L, 7L), array(id % 4, 4 + id % 3)) || array(8 + id div 2)"
        owner_items_df = spark.range(num_owners).selectExpr(
            "id AS owner",
            f"explode({items_expr}) AS item",
            "1 AS weight",
            "id % 5 = 0 AS is_seed",
        )
        assert (
            overlap.find_top_overlaps(owner_items_df, 5).filter("score >= 6").count()
            == num_owners
        )
    assert join_row_counts[3000] == 2 * join_row_counts[1500]


def test_top_overlaps_in_task_scans_scale_linearly_with_owners(spark, monkeypatch):
    original_read, scan_counts = overlap._read, {}
    scan_accumulator = spark.sparkContext.accumulator(0)

    def read_spy(query_items, item_index, excluded_pairs, depth, k):
        scan_accumulator.add(int(query_items[-1].clip(max=depth).sum()))
        return original_read(query_items, item_index, excluded_pairs, depth, k)

    monkeypatch.setattr(overlap, "_read", read_spy)
    for num_owners in (1500, 3000):
        items_expr = "array_except(sequence(0L, 7L), array(id % 4, 4 + id % 3)) || array(8 + id div 2)"
        owner_items_df = spark.range(num_owners).selectExpr(
            "id AS owner",
            f"explode({items_expr}) AS item",
            "1 AS weight",
            "id % 5 = 0 AS is_seed",
        )
        assert (
            overlap.find_top_overlaps(owner_items_df, 5).filter("score >= 6").count()
            == num_owners
        )
        scan_counts[num_owners], scan_accumulator.value = scan_accumulator.value, 0
    assert scan_counts[3000] / scan_counts[1500] == pytest.approx(2, rel=0.05)


def test_top_k_by_depth_fully_sorts_only_groups_with_large_k(skewed, monkeypatch):
    original_number_rows = ordered.number_rows
    fully_sorted_keys = []

    def number_rows_spy(df, *args):
        fully_sorted_keys.extend(collect_sorted_tuples(df.select("key").distinct()))
        return original_number_rows(df, *args)

    monkeypatch.setattr(ordered, "number_rows", number_rows_spy)
    depth_expr = "CASE key WHEN 'hot' THEN 2 WHEN '3' THEN 1000000 ELSE 4 END"
    df = skewed.selectExpr("*", f"{depth_expr} AS k")
    groups = group_by(collect_sorted_tuples(df), lambda row: row[0]).values()
    expected = [
        (*row, seq)
        for group in groups
        for seq, row in enumerate(group[: group[0][2]], 1)
    ]
    assert collect_sorted_tuples(top_k_by_depth(df, ["key"], ["id"], "k")) == expected
    assert fully_sorted_keys == [("3",)]


def test_normalize_counts_parses_each_format(spark):
    texts = [" 7 ", "7 Videos", "4.1M Views", "1.5Ki", "87 %", "87.5%", "1,037"]
    formats = ["plain", "leading", "abbreviated", "percent", "grouped"]
    df = spark.createDataFrame(list(enumerate(texts)), "n int, `shown text` string")
    counts_df = normalize_counts(
        df, {fmt: ("shown text", fmt) for fmt in formats}, {"M": 10**6, "Ki": 1024}
    )
    assert [row[1:] for row in collect_sorted_tuples(counts_df, "n", *formats)] == [
        (7, 7, 7, None, 7),
        (None, 7, 7, None, None),
        (None, None, 4_100_000, None, None),
        (None, None, 1536, None, None),
        (None, 87, 87, 87, None),
        (None, None, None, None, None),
        (None, None, None, None, 1037),
    ]


def test_zero_and_empty_values_count_as_present(spark):
    cards_df = make_input_df(
        spark, "card_records", [{"pos": 0, "title": "", "rating": 0}, {"pos": 1}]
    )
    assert collect_sorted_tuples(
        filter_complete(cards_df, ["title", "rating"]), "pos"
    ) == [(0,)]
    rejected_df = filter_incomplete(cards_df, ["title", "rating"])
    assert collect_sorted_tuples(rejected_df, "pos", "missing_fields") == [
        (1, "rating,title")
    ]
