"""Test jobs on a small synthetic crawl against hand-computed expected results."""

from datetime import date

import pytest

from castnet.cli import JOBS
from castnet.operators.reports import estimate_view_quantiles
from tests.naive.basics import BASE_URL
from tests.support import (
    add_file,
    assert_rows_equal,
    make_input_df,
    make_timestamp,
    collect_sorted_tuples,
)

A, B, C, D = (f"{BASE_URL}/watch.php?key={key}" for key in "abcd")
PHOTO_URL = "https://i.cdn.example/ann.jpg"
MAY, JUNE = date(2023, 5, 31), date(2023, 6, 2)

SAMPLE_TABLES = {
    "video_records": [
        dict(
            url=A,
            hour=0,
            accurate_views=100,
            duration="00:75:10",
            views_text="12K",
            likes="1.5",
        ),
        dict(
            url=A,
            hour=48,
            accurate_views=300,
            duration="PT1H2M3S",
            views_text="4.1M views",
        )
        | dict(
            title="River walk",
            upload_date="2023-05-31T23:30-05:00",
            accurate_likes=" 1,234",
        )
        | dict(
            performers=["Ann", "Bo", "Cy"],
            tags=["Sun", " sun", "sea"],
            categories=["City"],
        )
        | dict(production="professional", author="x"),
        dict(
            url=B,
            hour=1,
            accurate_views=500,
            duration=" 5:03",
            upload_date="2023-06-02",
        )
        | dict(
            title="Walk",
            performers=["ANN", "Di"],
            tags=["sun"],
            categories=["city", "River"],
        ),
        dict(
            url=C, hour=2, upload_date="2023-02-30", title="Riverwalk", views_text="2m"
        ),
    ],
    "performer_records": [
        dict(
            slug="ann",
            hour=0,
            view_count=10,
            site_rank=9,
            verified=False,
            photo="x.jpg",
        ),
        dict(
            slug="ann",
            hour=900,
            view_count=25,
            site_rank=4,
            verified=False,
            video_count=7,
        ),
        dict(
            slug="ann",
            hour=500,
            site_rank=2,
            verified=True,
            photo=PHOTO_URL,
            url="u",
            video_count=0,
        ),
        dict(slug="bo", hour=800, view_count=90, verified=False),
    ],
    "card_records": [
        dict(url=A, hour=5, rating=70),
        dict(url=A, hour=6),
        dict(url=B, hour=9, rating=60),
    ],
    "link_records": [
        dict(
            hour=3,
            page_url=f"{BASE_URL}/star/bo/videos?page=1",
            href="/watch.php?key=b",
        ),
        dict(
            hour=4,
            page_url=f"{BASE_URL}/model/bo/videos?page=2",
            href="/watch.php?key=d",
        ),
        dict(hour=2, page_url="elsewhere", href=D),
        dict(hour=1, page_url="elsewhere", href="/model/superstar?x=1"),
    ],
    "captures": [
        dict(hour=0, url=f"{BASE_URL}/video?o=mv&page=3", html=""),
        dict(hour=0, url=f"{BASE_URL}/video?o=mv&page=4"),
        dict(hour=0, url=f"{BASE_URL}/video?o=mv&page=5", html=""),
        dict(hour=0, url=D),
    ],
    "listing_requests": [
        dict(
            kind="videos",
            keywords=["WALK", None, "river"],
            sort_by="Viewed",
            quantity=10**6,
        ),
        dict(kind="videos", keywords=["home", "pro"], page=0),
        dict(kind="videos", sort_by="hottest", page=2, last_page=1),
        dict(kind="photos", keywords=["nature", "river", "city"]),
        dict(kind="performers", sort_by="videos by trend", page=2, last_page=3),
    ],
}

EXPECTED_ROWS = {
    "normalize_times": [
        (0, None, None, None),
        (1, 3723, "01:02:03", MAY),
        (2, 303, "00:05:03", JUNE),
        (3, None, None, None),
    ],
    "normalize_counts": [
        (0, None, 12_000, None, None),
        (1, 4_100_000, 4_100_000, None, 1234),
        (2, None, None, None, None),
        (3, None, None, None, None),
    ],
    "performer_history": [
        ("ann", make_timestamp(0), make_timestamp(500), None, False, False, 1, 9),
        ("ann", make_timestamp(500), make_timestamp(900), None, True, False, 1, 2),
        ("ann", make_timestamp(900), None, None, False, False, 1, 4),
        ("bo", make_timestamp(800), None, None, False, False, 1, None),
    ],
    "pick_valid_profiles": [
        ("ann", "u", PHOTO_URL, 0, 10, 4, True, False, True),
        ("bo", None, None, None, 90, None, False, False, False),
    ],
    "restore_video_ratings": [
        (0, A, make_timestamp(0), None, None),
        (1, A, make_timestamp(48), 70, make_timestamp(5)),
        (2, B, make_timestamp(1), None, None),
        (3, C, make_timestamp(2), None, None),
    ],
    "search_videos": [
        (0, 1, B, "Walk", 2),
        (0, 2, A, "River walk", 2),
        (1, 1, A, "River walk", 1),
    ],
    "hot_videos": [("city", 1, A, 200, 100.0)],
    "trending_performers": [(1, "ann", 10, 25, 15, 5)],
    "related_tags": [("sea", 1, "sun", 1, 1.5), ("sun", 1, "sea", 1, 1.5)],
    "performer_scorecard": [
        ("ann", 7, 2, 800, 400.0, MAY, JUNE, 1, 3, "city"),
        ("bo", None, 1, 300, 300.0, MAY, MAY, 1, 2, "city"),
    ],
    "category_rollup": [
        ("category_year", "city", 2023, 2, 1, 800, 2013.0),
        ("category_year", "river", 2023, 1, 0, 500, 303.0),
        ("category_year", None, None, 1, 0, 0, None),
        ("category", "city", None, 2, 1, 800, 2013.0),
        ("category", "river", None, 1, 0, 500, 303.0),
        ("category", None, None, 1, 0, 0, None),
        ("year", None, 2023, 2, 1, 800, 2013.0),
        ("year", None, None, 1, 0, 0, None),
        ("total", None, None, 3, 1, 800, 2013.0),
    ],
    "coappearance_edges": [
        ("ann", "bo", 1),
        ("ann", "cy", 1),
        ("ann", "di", 1),
        ("bo", "cy", 1),
    ],
    "network_triangles": [
        ("ann", 3, 1, 1 / 3),
        ("bo", 2, 1, 1),
        ("cy", 2, 1, 1),
        ("di", 1, 0, 0),
    ],
    "network_growth": [
        (date(2023, 5, 1), 1, 3, 3, 3, 3, 3, 3),
        (date(2023, 6, 1), 1, 2, 1, 1, 1, 4, 4),
    ],
    "resolve_links": [
        (0, B, None, None),
        (1, D, None, None),
        (2, D, None, None),
        (3, f"{BASE_URL}/model/superstar?x=1", "superstar?x=1", "model"),
    ],
    "crawl_frontier": [
        (B, "video", 1, make_timestamp(3), 0),
        (D, "video", 2, make_timestamp(2), 1),
    ],
    "cast_link_audit": [("bo", 2, 0, 1, 1, 1)],
    "listing_gaps": [
        (f"{BASE_URL}/video?o=mv", 1, 2, 2),
        (f"{BASE_URL}/video?o=mv", 4, 4, 1),
    ],
    "video_listing_urls": [
        (0, 1, None, "mv", f"{BASE_URL}/video/search?search=WALK+river&o=mv&page=1"),
        (
            1,
            1,
            "professional",
            None,
            f"{BASE_URL}/video/search?search=&p=professional&page=1",
        ),
    ],
    "album_listing_urls": [
        (3, 1, f"{BASE_URL}/albums/nature-city?search=river+&page=1")
    ],
    "performer_listing_urls": [
        (4, page, "t", f"{BASE_URL}/performers?o=t&page={page}") for page in (2, 3)
    ],
}


@pytest.fixture(scope="module")
def crawl(spark, tmp_path_factory):
    """Write `SAMPLE_TABLES` and return the directory. IDs are row indexes; `hour` sets timestamps."""
    input_dir = tmp_path_factory.mktemp("example")
    for table_name, rows in SAMPLE_TABLES.items():
        rows_with_defaults = [
            dict.fromkeys(("record_id", "page_id", "request_id"), row_index)
            | dict.fromkeys(
                ("scraped_at", "fetched_at"), make_timestamp(row.get("hour", 0))
            )
            | {"trophy": False, **row}
            for row_index, row in enumerate(rows)
        ]
        add_file(input_dir, table_name, rows_with_defaults)
    return str(input_dir)


@pytest.mark.parametrize("job", EXPECTED_ROWS)
def test_job_returns_expected_rows(spark, crawl, job):
    result_df = JOBS[job](spark, crawl)
    assert_rows_equal(
        result_df,
        [dict(zip(result_df.columns, row, strict=True)) for row in EXPECTED_ROWS[job]],
    )


def test_sorts_by_trending_and_hot_options(spark, crawl):
    performers_df = JOBS["sort_performers"](
        spark, crawl, options=["trending", "view"], k=1
    )
    actual = collect_sorted_tuples(performers_df, "sort_option", "slug", "view_gain")
    assert actual == [("trending", "ann", 15), ("view", "bo", None)]
    videos_df = JOBS["sort_videos"](spark, crawl, options=["hot", "new", "rate"], k=1)
    actual = collect_sorted_tuples(videos_df, "sort_option", "url", "views_per_day")
    assert actual == [("hot", A, 100), ("new", B, None), ("rate", A, 100)]


def test_sort_by_subscribers_reports_missing_column(spark, crawl):
    with pytest.raises(ValueError, match="needs a column subscribers"):
        JOBS["sort_performers"](spark, crawl, options=["subs"])


def test_quantiles_preserve_counts_beyond_double_precision(spark):
    view_counts = [
        ("one", 2**53 + 1),
        *(("many", 2**63 - 101 + i) for i in range(1, 101)),
    ]
    rows = [
        dict(
            record_id=i,
            scraped_at=make_timestamp(),
            url=str(i),
            categories=[category],
            accurate_views=views,
        )
        for i, (category, views) in enumerate(view_counts)
    ]
    assert collect_sorted_tuples(
        estimate_view_quantiles(make_input_df(spark, "video_records", rows))
    ) == [
        ("many", 100, 2**63 - 51, 2**63 - 11, 2**63 - 2),
        ("one", 1, *[2**53 + 1] * 3),
    ]
