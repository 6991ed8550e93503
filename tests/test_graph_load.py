"""Test the incremental property graph load against full daily snapshot rebuilds."""

from datetime import date

import pytest

from castnet.plans.daily import daily_graph_load
from castnet.sources.outputs import OutputFolder
from tests.naive.basics import (
    slugify_cast,
    group_by,
    normalize_labels,
    latest_by_key,
    table,
)
from tests.support import (
    add_file,
    assert_rows_equal,
    make_timestamp,
    collect_sorted_tuples,
)


def get_video_graph_elements(video):
    """Return a video's vertices and edges as captions keyed by `(element_type, src, dst)`."""
    video_id = f"Video:{video['url']}"
    elements = {("Video", video_id, ""): video["title"] or None}
    for vertex_type, edge_type, keys in [
        ("Performer", "APPEARS_IN", slugify_cast(video["performers"])),
        ("Author", "UPLOADED", {video["author"]} - {None, ""}),
        ("Category", "IN_CATEGORY", normalize_labels(video["categories"])),
        ("Tag", "HAS_TAG", normalize_labels(video["tags"])),
    ]:
        for key in keys:
            vertex_id = f"{vertex_type}:{key}"
            endpoints = (
                (vertex_id, video_id)
                if vertex_type in ("Performer", "Author")
                else (video_id, vertex_id)
            )
            elements |= {
                (vertex_type, vertex_id, ""): key,
                (edge_type, *endpoints): None,
            }
    return elements


def expected_changes(data_dir):
    performers_by_day, videos_by_day = (
        group_by(
            table(data_dir, table_name), lambda record: record["scraped_at"].date()
        )
        for table_name in ("performer_records", "video_records")
    )
    performer_vertices, elements_by_url, previous_graph = {}, {}, {}
    for day in sorted({*performers_by_day, *videos_by_day}):
        slugs = filter(
            None, (record["slug"] for record in performers_by_day.get(day, ()))
        )
        performer_vertices |= {
            ("Performer", f"Performer:{slug}", ""): slug for slug in slugs
        }
        latest_videos = latest_by_key(
            videos_by_day.get(day, ()), "url", "scraped_at", "record_id"
        )
        elements_by_url |= {
            url: get_video_graph_elements(video)
            for url, video in latest_videos.items()
            if url is not None
        }
        graph = performer_vertices | {
            key: caption
            for elements in elements_by_url.values()
            for key, caption in elements.items()
        }
        for key in {key for key, _ in graph.items() ^ previous_graph.items()}:
            change_type = (
                "added"
                if key not in previous_graph
                else "updated" if key in graph else "removed"
            )
            yield dict(zip(("element_type", "src", "dst"), key)) | {
                "load_day": day,
                "change_type": change_type,
                "element_kind": "edge" if key[2] else "vertex",
                "caption": graph.get(key),
            }
        previous_graph = graph


def test_changes_match_daily_snapshot_diffs(spark, data_dir):
    assert_rows_equal(daily_graph_load(spark, data_dir), expected_changes(data_dir))


def test_load_handles_failures_date_ranges_and_late_records(
    spark, tmp_path, monkeypatch
):
    original_replace_partitions = OutputFolder.replace_partitions
    written_days = []

    def fail_once_on_second_batch(self, name, rows, column, days):
        original_replace_partitions(self, name, rows, column, days)
        if name == "changed_vertices":
            written_days.extend(day.day for day in days)
            if written_days == [1, 3]:
                raise OSError("stopped for the test")

    def append_and_load(*records, **options):
        rows = [
            {
                "record_id": hour,
                "scraped_at": make_timestamp(hour),
                "url": "v",
                "tags": [tag],
            }
            for hour, tag in records
        ]
        data_dir = add_file(tmp_path, "video_records", rows)
        changes_df = daily_graph_load(spark, data_dir, f"{tmp_path}/out", **options)
        tag_changes_df = changes_df.filter("element_type = 'Tag'").selectExpr(
            "*", "substr(src, 5) AS tag"
        )
        for change_type, tag, caption in collect_sorted_tuples(
            tag_changes_df, "change_type", "tag", "caption"
        ):
            assert caption == (None if change_type == "removed" else tag)
        return collect_sorted_tuples(tag_changes_df, "load_day", "change_type", "tag")

    monkeypatch.setattr(OutputFolder, "replace_partitions", fail_once_on_second_batch)
    add_file(tmp_path, "performer_records", [])
    day_1, day_2, day_3 = (date(2024, 12, day) for day in (1, 2, 3))
    assert append_and_load() == []
    with pytest.raises(OSError, match="stopped"):
        append_and_load((0, "undone"), (1, "a"), (50, "b"), days_per_step=1)
    assert append_and_load() == [
        (day_1, "added", "a"),
        (day_3, "added", "b"),
        (day_3, "removed", "a"),
    ]
    revised_changes = append_and_load((30, "b"))
    assert revised_changes == [
        (day_1, "added", "a"),
        (day_2, "added", "b"),
        (day_2, "removed", "a"),
    ]
    assert append_and_load(last_day="2024-12-01", reload=True) == [
        (day_1, "added", "a")
    ]
    assert written_days == [1, 3, 3, 2, 3, 1]
