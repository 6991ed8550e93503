"""Test catalogue jobs that are approximate, implementation-defined, or hard to express in SQL."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from statistics import correlation

import pytest

from castnet.operators import ranking
from castnet.operators.catalog import get_current_performers
from castnet.plans import discovery, records
from castnet.sources.tables import read_table
from tests.naive.basics import (
    slugify_cast,
    read_current_videos,
    normalize_labels,
    table,
)
from tests.support import collect_sorted_tuples


def is_one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    shorter, longer = sorted((a, b), key=len)
    return len(longer) - len(shorter) == 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def test_match_cast_names_agrees_with_brute_force(spark, data_dir):
    known_slugs = {
        row["slug"] for row in table(data_dir, "performer_records") if row["slug"]
    }
    videos = read_current_videos(data_dir).values()
    expected = []
    for slug, count in Counter(
        s for video in videos for s in slugify_cast(video["performers"])
    ).items():
        candidates = (
            [slug]
            if slug in known_slugs
            else [k for k in known_slugs if is_one_edit_apart(slug, k)]
        )
        match_type = (
            "exact"
            if slug in known_slugs
            else ("unmatched", "near", "ambiguous")[min(len(candidates), 2)]
        )
        expected.append(
            (
                slug,
                count,
                match_type,
                candidates[0] if len(candidates) == 1 else None,
                len(candidates),
            )
        )
    assert collect_sorted_tuples(records.match_cast_names(spark, data_dir)) == sorted(
        expected
    )


def test_category_reach_is_within_five_percent(spark, data_dir):
    distinct_values = defaultdict(lambda: (set(), set(), set()))
    for row in table(data_dir, "video_records"):
        for category in normalize_labels(row["categories"]):
            for month in (f"{row['scraped_at']:%Y-%m}", "all"):
                videos, performers, authors = distinct_values[category, month]
                videos.add(row["url"])
                performers.update(slugify_cast(row["performers"]))
                authors.add(row["author"])
    actual = collect_sorted_tuples(discovery.approx_category_reach(spark, data_dir))
    assert [row[:2] for row in actual] == sorted(distinct_values)
    for row in actual:
        for estimate, values in zip(row[2:], distinct_values[row[:2]]):
            exact = len(values - {None})
            assert abs(estimate - exact) <= (max(3, 0.05 * exact) if exact else 0)


def test_view_quantiles_are_input_values_within_rank_tolerance(spark, data_dir):
    views = defaultdict(list)
    for video in read_current_videos(data_dir).values():
        if video["accurate_views"] is not None:
            for category in normalize_labels(video["categories"]):
                views[category].append(video["accurate_views"])
    actual = collect_sorted_tuples(discovery.approx_view_quantiles(spark, data_dir))
    assert [row[:2] for row in actual] == sorted(
        (name, len(v)) for name, v in views.items()
    )
    for category, n, *quantiles in actual:
        values = sorted(views[category])
        tolerance = 0.002 * n + 1
        for q, value in zip((0.5, 0.9, 0.99), quantiles):
            assert value in values
            assert (
                bisect_left(values, value) + 1 - tolerance
                <= q * n
                <= bisect_right(values, value) + tolerance
            )


def test_random_order_is_deterministic_and_uncorrelated_with_input(spark, data_dir):
    shuffled = collect_sorted_tuples(discovery.random_performers(spark, data_dir))
    positions = list(range(1, len(shuffled) + 1))
    assert sorted(seq for *_, seq in shuffled) == positions
    for rows in (shuffled, sorted(shuffled, key=lambda row: (row[1] is None, row[1]))):
        assert abs(correlation(positions, [seq for *_, seq in rows])) <= 5 / math.sqrt(
            len(positions)
        )

    records_df = read_table(spark, data_dir, "performer_records")
    repartitioned_df = get_current_performers(
        records_df.union(records_df).repartition(3), "site_rank"
    )
    assert (
        collect_sorted_tuples(
            ranking.shuffle_performers(repartitioned_df), "slug", "site_rank", "seq"
        )
        == shuffled
    )
    assert (
        collect_sorted_tuples(discovery.random_performers(spark, data_dir, seed=1))
        != shuffled
    )


@pytest.mark.parametrize(
    ("sort_by", "order"),
    [
        (None, "bca"),
        ("popular", "bca"),
        ("Most VIEWED videos", "cab"),
        ("alphabetical", "abc"),
        ("Most Subscribed", "bac"),
    ],
)
def test_sort_performers_matches_keywords_in_free_text(spark, sort_by, order):
    performers_df = spark.createDataFrame(
        [("a", None, 5, 2), ("b", 1, None, 3), ("c", 2, 9, 2)],
        "slug string, site_rank int, view_count bigint, subscribers int",
    )
    ranked = collect_sorted_tuples(
        ranking.sort_performers(performers_df, sort_by), "seq", "slug"
    )
    assert ranked == list(enumerate(order, 1))
