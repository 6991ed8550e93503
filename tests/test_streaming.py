"""Tests that streaming results are independent of arrival order, batch boundaries and restarts."""

import os
import time
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from castnet.cli import JOBS
from castnet.operators.details import DETAIL_FIELDS
from castnet.plans import streams
from castnet.sources import versioned
from castnet.sources.outputs import OutputFolder
from castnet.sources.scratch import get_shared_folder
from castnet.sources.tables import read_table, stream_table
from castnet.streaming import feeds, registers
from tests.naive import network, pages
from tests.naive.basics import group_by, latest_by_key, table
from tests.support import (
    add_file,
    assert_rows_equal,
    make_timestamp,
    collect_sorted_tuples,
)


def deduplicate_and_sort(records):
    return sorted(
        latest_by_key(records, "record_id").values(),
        key=lambda r: (r["scraped_at"], r["record_id"]),
    )


def expected_rows(job, data_dir):
    if job == "stream_upsert_performers":
        records_with_slug = (
            record
            for record in deduplicate_and_sort(table(data_dir, "performer_records"))
            if record["slug"]
        )
        groups = group_by(records_with_slug, lambda record: record["slug"]).values()
        return [group[-1] | {"first_seen": group[0]["scraped_at"]} for group in groups]
    if job == "stream_new_videos":
        cards = pages.filter_complete(
            deduplicate_and_sort(table(data_dir, "card_records"))
        )
        return [
            group[0]
            | {
                "first_seen": group[0]["scraped_at"],
                "last_seen": group[-1]["scraped_at"],
            }
            | {"sightings": len(group)}
            for group in group_by(cards, lambda card: card["url"]).values()
        ]
    if job == "stream_coappearance_edges":
        adjacency = network.build_network(network.read_casts(data_dir).values())
        return [
            {"src": a, "dst": b, "weight": w}
            for a in adjacency
            for b, w in adjacency[a].items()
            if a < b
        ]
    return getattr(pages.crawl(data_dir), job)()


def delete_last_commits(output_dir):
    """Delete each checkpoint's last commit to simulate a crash between batch write and commit."""
    for commits_dir in Path(output_dir, "_progress").glob("*/commits"):
        last_batch_id = max(
            int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
        )
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize("job", ["stream_upsert_performers", "stream_new_videos"])
def test_streaming_full_table_matches_reference(spark, data_dir, job):
    assert_rows_equal(JOBS[job](spark, data_dir), expected_rows(job, data_dir))


@pytest.mark.parametrize(
    ("job", "source", "build"),
    [
        ("stream_performer_feed", "captures", feeds.performer_feed),
        ("stream_video_feed", "captures", feeds.video_feed),
        ("stream_photo_feed", "captures", feeds.photo_feed),
        ("stream_request_feeds", "captures", feeds.request_feeds),
        ("stream_capture_health", "captures", registers.capture_health),
        ("stream_upsert_performers", "performer_records", registers.upsert_performers),
        ("stream_new_videos", "card_records", registers.new_videos),
        ("stream_coappearance_edges", "video_records", registers.coappearance_edges),
    ],
)
def test_results_are_unaffected_by_small_batches_restarts_replays_and_old_files(
    cluster_like, data_set, tmp_path, monkeypatch, job, source, build
):
    monkeypatch.setattr(versioned, "SNAPSHOT_INTERVAL", 2)
    spark = cluster_like
    full_data_dir = data_set("awkward")
    output = OutputFolder(spark, str(tmp_path / "out"))
    static_tables_by_feed = {
        feeds.video_feed: [source],
        feeds.photo_feed: [source],
        feeds.request_feeds: [source, "listing_requests"],
    }
    static_dfs = [
        read_table(spark, full_data_dir, name)
        for name in static_tables_by_feed.get(build, ())
    ]

    def ingest_parts(*parts, days_old=0):
        for part in parts:
            add_file(tmp_path, source, table(full_data_dir, source)[part::4])
            mtime = time.time() - days_old * 24 * 3600
            os.utime(tmp_path / f"{source}.parquet" / f"{part}.parquet", (mtime, mtime))
        stream_df = stream_table(spark, str(tmp_path), source, files_per_batch=1)
        return build(stream_df, *static_dfs, output).drain()

    ingest_parts(0, 1)
    delete_last_commits(output.root)
    assert_rows_equal(
        ingest_parts(2, 3, days_old=365), expected_rows(job, full_data_dir)
    )


def test_videos_in_same_state_bucket_keep_separate_casts(spark, tmp_path, monkeypatch):
    def ingest_records(*records):
        rows = [
            {
                "record_id": hour,
                "scraped_at": make_timestamp(hour),
                "url": url,
                "performers": cast,
            }
            for hour, url, cast in records
        ]
        stream_df = stream_table(
            spark, add_file(tmp_path, "video_records", rows), "video_records"
        )
        job = registers.coappearance_edges(
            stream_df, OutputFolder(spark, str(tmp_path / "out"))
        )
        [query] = job.start(availableNow=True)
        query.awaitTermination()
        assert (
            max(state.numRowsTotal for state in query.lastProgress.stateOperators) <= 2
        )
        return collect_sorted_tuples(job.result())

    monkeypatch.setattr(registers, "CAST_BUCKETS", 2, raising=False)
    assert ingest_records(*((10 + n, f"v{n}", ["a", "b"]) for n in range(50))) == [
        ("a", "b", 50)
    ]
    batch = (
        (1, "v0", ["x", "y"]),
        (70, "v1", ["a", "é"]),
        (71, "v2", None),
        (72, "v3", ["b", "a"]),
    )
    assert ingest_records(*batch) == [("a", "b", 48), ("a", "é", 1)]
    batch = (65, "v3", ["x", "y"]), (73, "v2", ["é", "a"])
    assert ingest_records(*batch) == [("a", "b", 48), ("a", "é", 2)]


def test_coappearance_edges_recover_from_failure_after_commit(
    spark, tmp_path, monkeypatch
):
    def ingest_records(*records):
        rows = [
            {
                "record_id": hour,
                "scraped_at": make_timestamp(hour),
                "url": url,
                "performers": cast,
            }
            for hour, url, cast in records
        ]
        data_dir = add_file(tmp_path, "video_records", rows)
        return collect_sorted_tuples(
            streams.stream_coappearance_edges(spark, data_dir, str(tmp_path / "out"))
        )

    def commit_then_fail(self, *args, **kwargs):
        original_commit(self, *args, **kwargs)
        raise OSError("stopped for the test")

    assert ingest_records((2, "v", ["a", "b"]), (3, "w", ["a", "b"])) == [("a", "b", 2)]
    original_commit = versioned.VersionedTable.commit
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(versioned.VersionedTable, "commit", commit_then_fail)
        ingest_records((4, "v", ["a", "c"]))
    assert ingest_records((1, "v", ["x", "y"]), (5, "w", None)) == [("a", "c", 1)]


@pytest.mark.parametrize(
    ("build", "join", "key"),
    [
        (feeds.video_feed, "join_details", "page_url"),
        # The join name must match the name `feeds` uses for `listings.follow_albums`.
        (feeds.photo_feed, "follow_albums", "album_url"),
    ],
)
def test_batch_joins_only_matching_static_rows_and_cleans_up_temp_files(
    spark, data_set, tmp_path, monkeypatch, build, join, key
):
    full_data_dir = data_set("sf0.001")
    original_join = getattr(feeds, join)
    join_key_sets = []

    def spy_on_join(batch_df, static_df):
        join_key_sets.append(
            (
                {*collect_sorted_tuples(batch_df, key)},
                {*collect_sorted_tuples(static_df, key)},
            )
        )
        return original_join(batch_df, static_df)

    monkeypatch.setattr(feeds, join, spy_on_join)
    add_file(tmp_path, "captures", table(full_data_dir, "captures")[::2])
    stream_df = stream_table(spark, str(tmp_path), "captures")
    output = OutputFolder(spark, f"{tmp_path}/out")
    job = build(stream_df, read_table(spark, full_data_dir, "captures"), output)
    scratch_dir = Path(get_shared_folder(spark).removeprefix("file:"))
    paths_before = {*scratch_dir.iterdir()}
    job.drain()
    assert set() < join_key_sets[-1][1] <= join_key_sets[-1][0]
    assert {*scratch_dir.iterdir()} <= paths_before


def test_video_feed_with_full_data_includes_detail_fields(spark, data_set):
    crawl = pages.crawl(data_set("awkward"))
    result_df = streams.stream_video_feed(spark, crawl.data_dir, full_data=True)
    assert result_df.columns == ["page_id", "pos", "page_url", "status", *DETAIL_FIELDS]
    assert_rows_equal(
        result_df,
        [card | crawl._record(card["url"]) for card in crawl.stream_video_feed()],
    )


def test_performer_records_without_slug_are_quarantined(spark, tmp_path):
    slugs = ["a", "", None]
    rows = [
        {"record_id": n, "scraped_at": make_timestamp(), "slug": slug}
        for n, slug in enumerate(slugs)
    ]
    streams.stream_upsert_performers(
        spark, add_file(tmp_path, "performer_records", rows), f"{tmp_path}/out"
    )
    rejected_df = spark.read.parquet(f"{tmp_path}/out/rejected_sightings")
    assert collect_sorted_tuples(rejected_df, "record_id") == [(1,), (2,)]


def test_running_query_processes_new_files(spark, tmp_path):
    def make_capture_rows(page_id):
        return [
            {"page_id": page_id, "url": "elsewhere", "fetched_at": make_timestamp()}
        ]

    stream_df = stream_table(
        spark, add_file(tmp_path, "captures", make_capture_rows(1)), "captures"
    )
    job = registers.capture_health(
        stream_df, OutputFolder(spark, str(tmp_path / "out"))
    )
    [query] = job.start(processingTime="0 seconds")
    try:
        query.processAllAvailable()
        assert collect_sorted_tuples(job.result(), "fetches") == [(1,)]
        staging_dir = Path(
            add_file(tmp_path / "staging", "captures", make_capture_rows(2)),
            "captures.parquet",
        )
        (tmp_path / "captures.parquet" / "next.parquet").hardlink_to(
            staging_dir / "0.parquet"
        )
        query.processAllAvailable()
        assert collect_sorted_tuples(job.result(), "fetches") == [(2,)]
    finally:
        query.stop()
