"""The site's sort options, computed over the stored catalogue."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, desc, expr

from castnet.functions import text, times
from castnet.operators.catalog import get_current_videos
from castnet.operators.ordered import number_rows, top_k
from castnet.operators.reduce import RECORD_ORDER, latest, summarize
from castnet.operators.skew import salted_join

MICROS_PER_HOUR = 3600 * 10**6
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Sort keywords mapped to measures, in match order. "trend" and "hot" use `compute_view_gains` and
# `compute_view_rates`. Records have no `subscribers` column; callers may add one.
PERFORMER_MEASURES = {
    "view": "view_count",
    "trend": "view_gain",
    "subs": "subscribers",
    "alpha": "slug",
    "videos": "video_count",
    "random": "random",
}
VIDEO_MEASURES = {
    "recent": "upload_day",
    "view": "accurate_views",
    "rate": "rating",
    "hot": "views_per_day",
    "long": "duration_seconds",
    "new": "upload_day",
}


def sort_performers(
    performers: DataFrame, sort_by: str | None, k: int = 100, seed: int = 0
) -> DataFrame:
    """Return the top `k` performers for a free-text sort option, falling back to site rank."""
    measure = resolve_sort_measure(sort_by, PERFORMER_MEASURES) or "site_rank"
    if measure == "random":
        sort_key = _seeded_sort_key(seed)
    else:
        _require_sort_column(performers, measure, sort_by)
        sort_key = (
            asc_nulls_last(measure)
            if measure in ("site_rank", "slug")
            else desc(measure)
        )
    return top_k(performers, [], [sort_key, "slug"], k)


def shuffle_performers(performers: DataFrame, seed: int = 0) -> DataFrame:
    """Assign each performer a `seq` in a pseudorandom order determined only by slug and seed."""
    return number_rows(
        performers, [], [_seeded_sort_key(seed), "slug"]
    ).withColumnRenamed("number", "seq")


def trending_performers(
    records: DataFrame, hours: int = 720, k: int = 100
) -> DataFrame:
    """Return the top `k` performers by view gain (see `compute_view_gains`)."""
    gains = compute_view_gains(records, hours)
    return top_k(gains, [], [desc("view_gain"), "slug"], k).select(
        "seq", *gains.columns
    )


def compute_view_gains(records: DataFrame, hours: int = 720) -> DataFrame:
    """Compute each performer's view and rank changes over the `hours` up to the latest scrape."""
    latest_micros = records.selectExpr("unix_micros(max(scraped_at))").scalar()
    valid_records = records.filter("slug != '' AND view_count IS NOT NULL").withColumn(
        "newest", latest_micros
    )
    is_recent = f"unix_micros(scraped_at) > newest - {hours * MICROS_PER_HOUR}"

    def latest_snapshot_expr(condition: str) -> str:
        sort_key = f"if({condition}, struct(scraped_at, record_id), NULL)"
        return f"max_by(struct(view_count, site_rank), {sort_key})"

    snapshots = summarize(
        valid_records,
        ["slug"],
        old=latest_snapshot_expr(f"NOT {is_recent}"),
        new=latest_snapshot_expr(is_recent),
    )
    return snapshots.filter("old IS NOT NULL AND new IS NOT NULL").selectExpr(
        "slug",
        "old.view_count AS views_before",
        "new.view_count AS views_now",
        "try_subtract(new.view_count, old.view_count) AS view_gain",
        "bigint(old.site_rank) - new.site_rank AS rank_gain",
    )


def compute_video_measures(
    video_records: DataFrame, card_records: DataFrame, *columns: str
) -> DataFrame:
    """Return current videos with their sort measures and `columns`. Only cards provide ratings."""
    ratings = get_current_videos(card_records.filter("rating IS NOT NULL"), "rating")
    videos = get_current_videos(
        video_records, "accurate_views", "duration", "upload_date", *columns
    )
    return videos.join(ratings.select("url", "rating"), "url", "left").selectExpr(
        "url",
        "accurate_views",
        "rating",
        f"{times.parse_duration('duration')} AS duration_seconds",
        f"{times.extract_first_date('upload_date')} AS upload_day",
        *columns,
    )


def sort_videos(videos: DataFrame, sort_by: str | None, k: int = 100) -> DataFrame:
    """Return the top `k` videos for a free-text sort option, falling back to URL order.

    `videos` is the output of `compute_video_measures`.
    """
    measure = resolve_sort_measure(sort_by, VIDEO_MEASURES)
    _require_sort_column(videos, measure or "url", sort_by)
    return top_k(videos, [], [desc(measure), "url"] if measure else ["url"], k)


def hot_videos(records: DataFrame, hours: int = 24, k: int = 10) -> DataFrame:
    """Return the top `k` videos per category by view rate (see `compute_view_rates`)."""
    rates = compute_view_rates(records, hours).selectExpr(
        f"explode({text.normalize_labels('categories')}) AS category",
        "url",
        "view_gain",
        "views_per_day",
    )
    top_videos = top_k(rates, ["category"], [desc("views_per_day"), "url"], k)
    return top_videos.select("category", "seq", "url", "view_gain", "views_per_day")


def compute_view_rates(records: DataFrame, hours: int = 24) -> DataFrame:
    """Compute each video's view growth rate as `(url, categories, view_gain, views_per_day)`.

    The rate compares the latest view count with the most recent one at least `hours` older.
    """
    valid_records = records.filter("url IS NOT NULL AND accurate_views IS NOT NULL")
    latest_counts = get_current_videos(
        valid_records, "accurate_views", "categories"
    ).selectExpr(
        "url",
        "categories",
        "accurate_views AS views_now",
        "unix_micros(scraped_at) AS now",
    )
    snapshots = valid_records.select("url", *RECORD_ORDER, "accurate_views")
    earlier_snapshots = salted_join(snapshots, latest_counts, ["url"]).filter(
        f"now - unix_micros(scraped_at) >= {max(hours * MICROS_PER_HOUR, 1)}"
    )
    gain_expr = "try_subtract(views_now, accurate_views)"
    return latest(earlier_snapshots, ["url"], RECORD_ORDER).selectExpr(
        "url",
        "categories",
        f"{gain_expr} AS view_gain",
        f"double({gain_expr}) * {MICROS_PER_DAY} / (now - unix_micros(scraped_at)) AS views_per_day",
    )


def resolve_sort_measure(
    sort_by: str | None, measures: Mapping[str, str]
) -> str | None:
    """Return the measure for the first keyword in `measures` that `sort_by` contains, or None."""
    return next(
        (m for keyword, m in measures.items() if keyword in (sort_by or "").lower()),
        None,
    )


def _require_sort_column(df: DataFrame, measure: str, sort_by: str | None) -> None:
    if measure not in df.columns:
        raise ValueError(
            f"Sorting by {sort_by!r} needs a column {measure}, which the rows lack"
        )


def _seeded_sort_key(seed: int) -> Column:
    return expr(f"xxhash64({int(seed)}L, slug)")
