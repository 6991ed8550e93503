"""Tests for job reads and writes to directories and databases, including reruns and failures."""

import json
from dataclasses import replace
from datetime import date
from pathlib import Path
from urllib.parse import quote

import pytest

from castnet.operators import catalog
from castnet.plans import crawl, daily, listings, records
from castnet.sources import versioned
from castnet.sources.outputs import OutputFolder
from castnet.sources.pages import scan_pages
from castnet.sources.tables import read_table
from tests.naive import pages
from tests.naive.basics import BASE_URL, table
from tests.support import (
    add_file,
    assert_rows_equal,
    make_timestamp,
    collect_rows,
    collect_sorted_tuples,
)

EDGE_CASE_STRINGS = [
    'a,"b"',
    "back\\slash\\",
    '\\"',
    " pad ",
    "\r\n",
    "a\nb\rc\r\nd",
    "#1",
    "🎬\xa0\0",
    '""',
]


@pytest.fixture
def awkward(data_set):
    return data_set("awkward")


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.mark.parametrize("file_format", ["parquet", "json", "csv"])
def test_records_round_trip_unchanged(cluster_like, out, file_format):
    rows = [
        (text, make_timestamp(1e-9 + n))
        for n, text in enumerate([*EDGE_CASE_STRINGS, None])
    ]
    input_df = cluster_like.createDataFrame(rows, "text string, at timestamp")
    output = OutputFolder(cluster_like, out)
    output.write("records", input_df, file_format)
    assert collect_sorted_tuples(
        output.write("records", input_df, file_format)
    ) == collect_sorted_tuples(input_df)


def test_malformed_json_lines_are_quarantined_with_raw_text(spark, tmp_path, out):
    page = {
        "page_id": 1,
        "url": "u",
        "fetched_at": make_timestamp(1e-9),
        "html": "".join(EDGE_CASE_STRINGS),
    }
    line = json.dumps(page, default=lambda timestamp: timestamp.isoformat())
    # Intentionally malformed records.
    malformed_lines = [
        line[:-1],
        "not json",
        '{"page_id": "x"}',
        '{"html": "no id"}',
        line + line,
        f"[{line}]",
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "pages.json").write_text(
        "\n".join([line, *malformed_lines, "", line])
    )
    crawl.load_pages(spark, str(tmp_path / "in"), out)
    assert collect_rows(read_table(spark, out, "captures")) == [page, page]
    unreadable_df = spark.read.parquet(f"{out}/unreadable_pages")
    assert collect_sorted_tuples(unreadable_df, "damaged_text") == sorted(
        (text,) for text in malformed_lines
    )


def test_scan_pages_reads_html_files(spark, tmp_path):
    html_by_url = {
        f"{BASE_URL}/video/search?search=a+b%C3%A9&page=1": "<p>é\r\n</p>\n",
        f"{BASE_URL}/x": "x",
    }
    for url, html in html_by_url.items():
        (tmp_path / f"{quote(url, safe='')}.html").write_bytes(html.encode())
    # Intentionally invalid UTF-8.
    (tmp_path / "binary.html").write_bytes(b"ab\xff")
    (tmp_path / "notes.txt").write_text("not a page")
    pages_df, unreadable_df = scan_pages(spark, str(tmp_path), "html")
    assert collect_sorted_tuples(pages_df, "url", "html") == sorted(html_by_url.items())
    assert collect_sorted_tuples(unreadable_df, "damaged_text") == [
        ("ab\N{REPLACEMENT CHARACTER}",)
    ]


def test_scan_pages_reads_parquet(spark, tmp_path):
    page = {"page_id": 1, "url": "u", "fetched_at": make_timestamp(), "html": None}
    add_file(tmp_path, "captures", [page, {"page_id": 2}])
    pages_df, unreadable_df = scan_pages(
        spark, f"{tmp_path}/captures.parquet", "parquet"
    )
    assert collect_rows(pages_df) == [page]
    assert collect_sorted_tuples(unreadable_df, "damaged_text") == [('{"page_id":2}',)]


def test_rerun_overwrites_only_its_own_tables(spark, awkward, out):
    listings.top_performer_videos(spark, awkward, out, 5)
    Path(out, "keep.txt").write_text("not the job's")
    links_df = listings.top_performer_videos(spark, awkward, out, 2)
    assert collect_sorted_tuples(
        spark.read.parquet(f"{out}/top_performers"), "seq"
    ) == [(1,), (2,)]
    assert {*collect_sorted_tuples(links_df, "seq")} == {(1,), (2,)}
    assert Path(out, "keep.txt").exists()
    assert spark.read.parquet(f"{out}/_replaced/top_performers/*").count() == 5


def test_failed_overwrite_preserves_existing_table(spark, out):
    output = OutputFolder(spark, out)
    output.write("numbers", spark.range(2))
    failing_df = spark.range(1).selectExpr(
        "bigint(raise_error('stopped for the test')) AS id"
    )
    with pytest.raises(Exception, match="stopped for the test"):
        output.write("numbers", failing_df)
    assert collect_sorted_tuples(spark.read.parquet(output.path("numbers"))) == [
        (0,),
        (1,),
    ]


def test_lookup_slug_can_contain_slash(spark, tmp_path, out):
    add_file(tmp_path, "performer_lookups", [{"lookup_id": 1, "slug": "a/b"}])
    page = {
        "url": f"{BASE_URL}/star/a/b/videos?page=1",
        "html": '<a href="/watch.php?key=k">',
    }
    data_dir = add_file(
        tmp_path, "captures", [page | {"page_id": 1, "fetched_at": make_timestamp()}]
    )
    links_df = listings.performer_videos(spark, data_dir, out)
    assert collect_sorted_tuples(links_df) == [
        ("a/b", "star", 1, 0, f"{BASE_URL}/watch.php?key=k")
    ]
    statuses_df = listings.performer_lookup_status(spark, data_dir)
    assert collect_sorted_tuples(statuses_df) == [
        (1, f"{BASE_URL}/star/a/b/videos", "unfinished", 1)
    ]


def test_rejected_lookups_include_reason(spark, tmp_path, out):
    lookups = [
        ("", "star"),
        ("a", "studio"),
        ("gone", "STAR"),
        ("gone", None),
        ("a", "model"),
    ]
    rows = [
        {"lookup_id": n, "slug": s, "profile_type": t}
        for n, (s, t) in enumerate(lookups)
    ]
    add_file(tmp_path, "performer_lookups", rows)
    page = {
        "url": f"{BASE_URL}/star/gone/videos?page=1",
        "html": "<title>Top Performers</title>",
    }
    add_file(
        tmp_path, "captures", [page | {"page_id": 1, "fetched_at": make_timestamp()}]
    )
    assert listings.performer_videos(spark, str(tmp_path), out).isEmpty()
    assert collect_sorted_tuples(spark.read.parquet(f"{out}/rejected_lookups")) == [
        ("", "star", "bad_name", 1),
        ("a", "studio", "bad_type", 1),
        ("gone", "star", "missing_profile", 2),
    ]


def test_every_card_is_retained_or_quarantined(spark, awkward, out):
    complete_ids_df = records.filter_complete_cards(spark, awkward, out).select(
        "record_id"
    )
    all_ids_df = complete_ids_df.union(
        spark.read.parquet(f"{out}/incomplete_cards").select("record_id")
    )
    assert collect_sorted_tuples(all_ids_df) == sorted(
        {(r["record_id"],) for r in table(awkward, "card_records")}
    )


def test_every_directory_entry_is_counted_or_quarantined(spark, awkward, out):
    usable_count = sum(
        row["entries"]
        for row in collect_rows(records.latest_performers(spark, awkward, out))
    )
    unusable_count = spark.read.parquet(f"{out}/unusable_entries").count()
    assert unusable_count and usable_count + unusable_count == len(
        table(awkward, "directory_entries")
    )


def test_compaction_writes_latest_captures_partitioned_by_page_kind(
    spark, awkward, out
):
    crawl.compact_captures(spark, awkward, out)
    assert_rows_equal(
        spark.read.parquet(f"{out}/latest_captures"),
        pages.crawl(awkward).latest.values(),
    )
    assert Path(out, "latest_captures", "page_kind=video").is_dir()


def test_integrity_check_reports_duplicate_and_orphaned_keys(spark):
    graph = {
        "vertices": spark.createDataFrame([("a",), ("a",), ("b",)], ["id"]),
        "edges": spark.createDataFrame([("a", "b"), ("c", "d")], ["src", "dst"]),
    }
    with pytest.raises(
        catalog.IntegrityError, match="vertices: 1 repeated and 2 absent keys"
    ):
        catalog.check_integrity(graph, catalog.GRAPH_KEYS, catalog.GRAPH_FOREIGN_KEYS)


def test_small_changes_do_not_rewrite_a_large_table(spark, out, monkeypatch):
    monkeypatch.setattr(versioned, "SNAPSHOT_INTERVAL", 2)
    versioned_table = versioned.VersionedTable(spark, out, "id bigint", ["id"])
    for version, row_count in enumerate([100_000, 1, 1]):
        versioned_table.commit(spark.range(row_count), version)
    assert not list(Path(out).glob("snapshot-*"))


def test_versioned_table_ignores_incomplete_and_duplicate_commits(
    spark, out, monkeypatch
):
    monkeypatch.setattr(versioned, "SNAPSHOT_INTERVAL", 2)
    versioned_table = versioned.VersionedTable(
        spark, out, "id bigint, value bigint", ["id"]
    )
    ids_df = spark.range(3)
    assert collect_sorted_tuples(versioned_table.read()) == []
    versioned_table.commit(ids_df.selectExpr("id", "id AS value"), 0)
    versioned_table.commit(ids_df.selectExpr("id", "-1L AS value"), 0)
    Path(out, "changes-0000000001-stopped").mkdir()
    Path(out, "changes-0000000001-stopped", "part-0.parquet").write_text(
        "cut off on purpose"
    )
    assert collect_sorted_tuples(versioned_table.read()) == [(0, 0), (1, 1), (2, 2)]
    versioned_table.commit(
        ids_df.filter("id > 0").selectExpr("id", "7L AS value"), 1, deleted="id = 2"
    )
    versioned_table.commit(ids_df.filter("id = 0").selectExpr("id", "8L AS value"), 2)
    assert collect_sorted_tuples(versioned_table.read(before=2)) == [(0, 0), (1, 7)]
    assert collect_sorted_tuples(versioned_table.read()) == [(0, 8), (1, 7)]
    assert all("snapshot" in file for file in versioned_table.read().inputFiles())


def count_rows_by_day(spark, output_dir, table_name):
    df = spark.read.schema("page_id bigint, load_day date").parquet(
        f"{output_dir}/{table_name}"
    )
    return dict(collect_sorted_tuples(df.groupBy("load_day").count()))


def test_daily_load_resumes_from_incomplete_days(spark, awkward, out, monkeypatch):
    original_write_days = daily._write_days
    written_days = []

    def fail_after_writing_second_day(output, records_df, days):
        original_write_days(output, records_df, days)
        written_days.extend(day.day for day in days)
        if written_days == [1, 2]:
            raise OSError("stopped for the test")

    monkeypatch.setattr(daily, "_write_days", fail_after_writing_second_day)
    with pytest.raises(OSError, match="stopped"):
        daily.daily_catalog_load(spark, awkward, out, days_per_step=1)
    expected = list(pages.crawl(awkward).daily_catalog_load())
    assert_rows_equal(daily.daily_catalog_load(spark, awkward, out), expected)
    day = "2024-12-02"
    reloaded_df = daily.daily_catalog_load(
        spark, awkward, out, first_day=day, last_day=day, reload=True
    )
    assert_rows_equal(
        reloaded_df, [row for row in expected if str(row["load_day"]) == day]
    )
    assert written_days == [1, 2, 2, 4, 2]
    count_column_by_table = {
        "daily_videos": "loaded_records",
        "daily_cast": "cast_rows",
        "daily_quarantine": "quarantined",
    }
    for table_name, column in count_column_by_table.items():
        assert count_rows_by_day(spark, out, table_name) == {
            r["load_day"]: r[column] for r in expected if r[column]
        }


def test_late_arriving_capture_reloads_its_daily_partition(
    spark, awkward, tmp_path, out
):
    reference_crawl = pages.crawl(awkward)
    url = next(
        r["page_url"]
        for r in reference_crawl.extract_video_details()
        if r["status"] == "ok"
    )

    def load_captures(*captures):
        rows = [
            {
                "page_id": hour,
                "url": url,
                "fetched_at": make_timestamp(hour),
                "html": html,
            }
            for hour, html in captures
        ]
        daily.daily_catalog_load(spark, add_file(tmp_path, "captures", rows), out)
        return [
            count_rows_by_day(spark, out, name)
            for name in ("daily_videos", "daily_quarantine")
        ]

    first_day = date(2024, 12, 1)
    second_day = date(2024, 12, 2)
    assert load_captures((1, ""), (25, "")) == [{}, {first_day: 1, second_day: 1}]
    assert load_captures((2, reference_crawl.latest[url]["html"])) == [
        {first_day: 1},
        {second_day: 1},
    ]
