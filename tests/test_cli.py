"""Tests for the CLI, custom site profiles, and empty input."""

import json

import pytest

from castnet.cli import JOBS, main
from castnet.sources.tables import SCHEMAS
from tests.support import add_file, make_timestamp, collect_sorted_tuples


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("empty")
    for table_name in SCHEMAS:
        add_file(input_dir, table_name, [])
    return str(input_dir)


def test_main_job_supports_custom_site_profile(spark, tmp_path, capsys):
    site_profile = {
        "base_url": "https://it's.example",
        "performers_path": "/people",
        "profile_paths": {"artist": "/artist/"},
        "video_list_path": "/clips",
        "video_link_prefix": "/clip/",
        "profile_photo_marker": "/faces/",
        "count_suffixes": {"k": 1000},
        "selectors": {
            "performer_container": "ol",
            "rank": "b",
            "photo_attribute": "src",
        },
    }
    # Synthetic test pages.
    card_html = (
        "<li><b>1</b><a href=/artist/ann><img src=/faces/1.jpg></a>"
        "<span class=video-count>2</span><span class=view-count>1.5k</span>"
    )
    pages = {
        "/people?page=1": f"<ol>{card_html * 3}",
        "/artist/ann/clips?page=1": "<a href=/clip/9>",
    }
    rows = [
        {
            "page_id": page_id,
            "url": site_profile["base_url"] + path,
            "fetched_at": make_timestamp(),
            "html": html,
        }
        for page_id, (path, html) in enumerate(pages.items())
    ]
    (tmp_path / "site.json").write_text(json.dumps(site_profile))
    options = [
        "--output",
        f"{tmp_path}/out",
        "--site",
        f"{tmp_path}/site.json",
        "--set",
        "count=2",
    ]
    main(["top_performer_videos", add_file(tmp_path, "captures", rows), *options])

    assert capsys.readouterr().out.count("https://it's.example/clip/9") == 2
    performers_df = spark.read.parquet(f"{tmp_path}/out/top_performers")
    assert (
        collect_sorted_tuples(performers_df, "slug", "profile_type", "view_count")
        == [("ann", "artist", 1500)] * 2
    )


def test_output_directory_is_named_after_job(spark, data_set, tmp_path):
    options = [
        "--output",
        str(tmp_path),
        "--format",
        "json",
        "--set",
        'options=["view"]',
        "--set",
        "k=2",
    ]
    main(["sort_videos", data_set("sf0.001"), *options])
    output_df = spark.read.json(f"{tmp_path}/sort_videos")
    assert collect_sorted_tuples(output_df, "sort_option", "seq") == [
        ("view", 1),
        ("view", 2),
    ]


def test_rejects_unknown_option(capsys):
    with pytest.raises(SystemExit):
        main(["sort_videos", "anywhere", "--set", "colour=red"])
    assert "colour" in capsys.readouterr().err
