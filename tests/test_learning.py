"""Evaluate the models on held-out videos and edges."""

import math
import random
from bisect import bisect_left, bisect_right
from datetime import date
from statistics import fmean, pvariance

import pytest

from castnet.graph.network import Messenger, Network
from castnet.learning import embeddings, partnerships, videos
from castnet.operators.catalog import get_dated_casts
from castnet.plans import models
from tests.naive.basics import (
    slugify_cast,
    read_current_videos,
    group_by,
    parse_upload_day,
)
from tests.naive.network import read_casts, build_network
from tests.support import (
    assert_rows_equal,
    make_input_df,
    make_timestamp,
    collect_rows,
    collect_sorted_tuples,
)

CUTOFF_DATE = date(2024, 1, 1)
LABELS = ("professional", "homemade")


def get_period(video):
    day = parse_upload_day(video["upload_date"])
    return day and ("early" if day < CUTOFF_DATE else "late")


def build_expected_network(data_dir, period):
    period_videos = (
        video
        for video in read_current_videos(data_dir).values()
        if get_period(video) == period
    )
    return build_network([slugify_cast(video["performers"]) for video in period_videos])


def compute_auc(positives, negatives):
    negatives = sorted(negatives)
    doubled_ranks = (
        bisect_left(negatives, x) + bisect_right(negatives, x) for x in positives
    )
    return fmean(doubled_ranks) / 2 / len(negatives)


def test_production(spark, data_dir):
    predictions = collect_sorted_tuples(models.predict_production(spark, data_dir))
    assert [row[:2] for row in predictions] == sorted(
        (url, video["production"] if video["production"] in LABELS else None)
        for url, video in read_current_videos(data_dir).items()
        if get_period(video) != "early" or video["production"] not in LABELS
    )
    assert all(
        0 <= p <= 1 and predicted == LABELS[p < 0.5] for *_, p, predicted in predictions
    )
    professional, homemade = (
        [row[2] for row in predictions if row[1] == label] for label in LABELS
    )
    if len(professional + homemade) >= 300:
        assert compute_auc(professional, homemade) >= 0.75


def test_views(spark, data_dir):
    predictions_df = models.predict_video_views(spark, data_dir)
    holdout_videos = [
        video
        for video in read_current_videos(data_dir).values()
        if get_period(video) == "late"
    ]
    view_counts = {video["url"]: video["accurate_views"] for video in holdout_videos}
    targets = {
        url: None if n is None or n < 0 else math.log1p(n)
        for url, n in view_counts.items()
    }
    expected = [
        {"url": url, "actual_log_views": target} for url, target in targets.items()
    ]
    assert_rows_equal(predictions_df.drop("predicted_log_views"), expected)
    predictions = collect_sorted_tuples(predictions_df)
    assert all(math.isfinite(predicted) for *_, predicted in predictions)
    labeled = [
        (actual, predicted)
        for _, actual, predicted in predictions
        if actual is not None
    ]
    if len(labeled) >= 300:
        mse = fmean((actual - predicted) ** 2 for actual, predicted in labeled)
        assert mse < (0.8 if len(labeled) >= 3000 else 1) * pvariance(
            a for a, _ in labeled
        )


@pytest.mark.parametrize("check", [test_production, test_views])
def test_models_meet_quality_thresholds_on_largest_sample(spark, data_set, check):
    sample_dir = data_set("sf0.1")
    holdout_videos = [
        video
        for video in read_current_videos(sample_dir).values()
        if get_period(video) == "late"
    ]
    assert sum((video["accurate_views"] or -1) >= 0 for video in holdout_videos) >= 3000
    check(spark, sample_dir)


def test_partnerships(spark, data_dir):
    train_graph = {
        slug: partners
        for slug, partners in build_expected_network(data_dir, "early").items()
        if partners
    }
    predictions = group_by(
        collect_sorted_tuples(models.predict_partnerships(spark, data_dir)),
        lambda row: row[0],
    )
    for slug, rows in predictions.items():
        _, ranks, candidates, scores = map(list, zip(*rows))
        assert ranks == list(range(1, len({*candidates}) + 1)) and len(ranks) <= 10
        assert all(
            candidate in train_graph
            and candidate != slug
            and candidate not in train_graph[slug]
            for candidate in candidates
        )
        assert (
            scores == sorted(scores, reverse=True) and 0 < scores[-1] <= scores[0] <= 1
        )
    hits = [
        any(row[2] in new_partners for row in predictions.get(slug, ()))
        for slug, partners in build_expected_network(data_dir, "late").items()
        if slug in train_graph
        and (new_partners := {*partners} & train_graph.keys() - {*train_graph[slug]})
    ]
    if len(hits) >= 200:
        assert fmean(hits) >= 0.35


def test_holdout_labels_do_not_leak_into_predictions(spark, data_set):
    current_videos = list(read_current_videos(data_set("sf0.001")).values())

    def make_input_pair(**overrides):
        altered_videos = [
            video if get_period(video) == "early" else video | overrides
            for video in current_videos
        ]
        return make_input_df(spark, "video_records", current_videos), make_input_df(
            spark, "video_records", altered_videos
        )

    baseline_df, altered_df = map(
        videos.predict_production, make_input_pair(production="homemade")
    )
    assert_rows_equal(baseline_df.drop("actual"), collect_rows(altered_df))
    count_overrides = {
        "accurate_views": 1,
        "views_text": "1",
        "likes": "1",
        "accurate_likes": "1",
    }
    baseline_df, altered_df = map(
        videos.predict_video_views, make_input_pair(**count_overrides)
    )
    assert_rows_equal(baseline_df.drop("actual_log_views"), collect_rows(altered_df))
    baseline_df, altered_df = (
        partnerships.predict_partnerships(get_dated_casts(df))
        for df in make_input_pair(performers=[])
    )
    assert_rows_equal(baseline_df, collect_rows(altered_df))


def test_predictions_with_insufficient_training_data(spark):
    holdout_video = {
        "record_id": 1,
        "scraped_at": make_timestamp(),
        "url": "late",
        "upload_date": "2024-02-02",
    }
    train_video = holdout_video | {
        "url": "early",
        "upload_date": "2020-01-01",
        "production": "homemade",
    }
    records_df = make_input_df(spark, "video_records", [holdout_video, train_video])
    assert collect_sorted_tuples(videos.predict_production(records_df)) == [
        ("late", None, 0.5, "professional")
    ]
    assert collect_sorted_tuples(videos.predict_video_views(records_df)) == [
        ("late", None, 0.0)
    ]
    records_df = make_input_df(
        spark, "video_records", [holdout_video, train_video | {"accurate_views": 9}]
    )
    assert collect_sorted_tuples(videos.predict_video_views(records_df)) == [
        ("late", None, pytest.approx(math.log(10)))
    ]


def test_every_performer_gets_a_unit_vector(spark, data_dir):
    rows = collect_sorted_tuples(
        models.performer_embeddings(spark, data_dir, dimensions=16)
    )
    assert [slug for slug, _ in rows] == sorted(
        build_network(read_casts(data_dir).values())
    )
    assert all(len(v) == 16 and math.hypot(*v) == pytest.approx(1) for _, v in rows)


def test_vectors_are_sent_once_per_block_regardless_of_degree(spark, monkeypatch):
    original_send, message_counts = Messenger.send, []

    def send_spy(self, state):
        message_counts.append(original_send(self, state).count())
        return original_send(self, state)

    slugs = [f"p{i:02}" for i in range(80)]
    casts_df = spark.createDataFrame(
        [(slugs[:60],), (slugs[40:],)], "members array<string>"
    )
    network = Network.from_casts(casts_df)
    with monkeypatch.context() as patch:
        patch.setattr(Messenger, "send", send_spy)
        baseline_rows = collect_sorted_tuples(
            embeddings.performer_embeddings(network, 8)
        )
    assert len(message_counts) == 3 and max(message_counts) <= 6 * len(slugs)
    monkeypatch.setattr(embeddings, "NUMBERS_PER_BLOCK", 40)
    small_block_rows = collect_sorted_tuples(
        embeddings.performer_embeddings(network, 8)
    )
    assert small_block_rows == [
        (slug, pytest.approx(vector)) for slug, vector in baseline_rows
    ]


def test_embeddings_distinguish_holdout_edges_from_non_edges(spark, data_set):
    network = build_network(read_casts(data_set("sf0.01")).values())
    edges = sorted(
        (a, b, weight) for a in network for b, weight in network[a].items() if a < b
    )
    holdout_edges = edges[::10]
    slugs = sorted(network)
    train_network = Network.from_ties(
        spark.createDataFrame(
            sorted({*edges} - {*holdout_edges}), ["src", "dst", "weight"]
        ),
        spark.createDataFrame([(slug,) for slug in slugs], ["slug"]),
    )
    vectors = dict(
        collect_sorted_tuples(embeddings.performer_embeddings(train_network))
    )
    rng = random.Random(4)
    pairs = (rng.sample(slugs, 2) for _ in range(2000))
    negative_scores = [
        math.sumprod(vectors[a], vectors[b]) for a, b in pairs if b not in network[a]
    ]
    positive_scores = [
        math.sumprod(vectors[a], vectors[b]) for a, b, _ in holdout_edges
    ]
    assert compute_auc(positive_scores, negative_scores) >= 0.8
