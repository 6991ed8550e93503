"""Jobs that sort, search and summarize the stored catalog."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from castnet.functions.literals import quote
from castnet.operators import ranking, reports, search
from castnet.operators.catalog import get_current_performers
from castnet.operators.reduce import union_all
from castnet.site import DEFAULT_SITE, SiteProfile
from castnet.sources.scratch import checkpoint
from castnet.sources.tables import read_table


def sort_performers(
    spark: SparkSession,
    data_dir: str,
    *,
    options: Sequence[str] = ("rank", "view", "videos", "alpha"),
    k: int = 100,
) -> DataFrame:
    """List the top `k` performers for each sort option.

    `trend` adds a `view_gain` column. `subs` is rejected because records have no subscriber count.
    """
    records = read_table(spark, data_dir, "performer_records")
    measures = "site_rank", "view_count", "video_count"
    performers = get_current_performers(records, *measures).select("slug", *measures)
    if "view_gain" in (
        ranking.resolve_sort_measure(o, ranking.PERFORMER_MEASURES) for o in options
    ):
        view_gains = ranking.compute_view_gains(records).select("slug", "view_gain")
        performers = performers.join(view_gains, "slug", "left")
    return _build_top_k_lists(ranking.sort_performers, performers, options, k)


def random_performers(
    spark: SparkSession, data_dir: str, *, seed: int = 0
) -> DataFrame:
    """Return all performers in a random order that is deterministic for a given seed."""
    performers = get_current_performers(
        read_table(spark, data_dir, "performer_records"), "site_rank"
    )
    return ranking.shuffle_performers(performers.select("slug", "site_rank"), seed)


def trending_performers(
    spark: SparkSession, data_dir: str, *, hours: int = 720, k: int = 100
) -> DataFrame:
    """List the top `k` performers by views gained in the lookback window (default 30 days)."""
    return ranking.trending_performers(
        read_table(spark, data_dir, "performer_records"), hours, k
    )


def sort_videos(
    spark: SparkSession,
    data_dir: str,
    *,
    options: Sequence[str] = ("view", "rate", "long", "new"),
    k: int = 100,
) -> DataFrame:
    """List the top `k` videos for each sort option; `hot` adds a `views_per_day` column."""
    videos = _load_video_measures(spark, data_dir)
    if "views_per_day" in (
        ranking.resolve_sort_measure(o, ranking.VIDEO_MEASURES) for o in options
    ):
        view_rates = ranking.compute_view_rates(
            read_table(spark, data_dir, "video_records")
        )
        videos = videos.join(view_rates.select("url", "views_per_day"), "url", "left")
    return _build_top_k_lists(ranking.sort_videos, checkpoint(videos), options, k)


def hot_videos(spark: SparkSession, data_dir: str, *, k: int = 10) -> DataFrame:
    """List the top `k` videos per category by current view rate."""
    return ranking.hot_videos(read_table(spark, data_dir, "video_records"), k=k)


def search_videos(
    spark: SparkSession, data_dir: str, *, site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    """Search the stored catalog by keyword, using each request's facet, sort option and limit."""
    videos = _load_video_measures(spark, data_dir, *search.SEARCHED_COLUMNS)
    return search.search_videos(
        read_table(spark, data_dir, "listing_requests"), videos, site
    )


def related_tags(spark: SparkSession, data_dir: str, *, k: int = 10) -> DataFrame:
    """Suggest related search terms using the top `k` co-occurring tags for each tag."""
    return search.related_tags(read_table(spark, data_dir, "video_records"), k)


def performer_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each known performer's videos alongside the site-reported video count."""
    performers = read_table(spark, data_dir, "performer_records")
    return reports.performer_scorecard(
        performers, read_table(spark, data_dir, "video_records")
    )


def category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report catalog size, views and duration by category and year, with subtotals."""
    return reports.category_rollup(read_table(spark, data_dir, "video_records"))


def approx_category_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct video, performer and author counts per category, monthly and overall."""
    return reports.estimate_category_reach(read_table(spark, data_dir, "video_records"))


def approx_view_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of video views in each category."""
    return reports.estimate_view_quantiles(read_table(spark, data_dir, "video_records"))


def _load_video_measures(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    cards = read_table(spark, data_dir, "card_records")
    return ranking.compute_video_measures(
        read_table(spark, data_dir, "video_records"), cards, *columns
    )


def _build_top_k_lists(
    sort_fn: Callable, df: DataFrame, options: Sequence[str], k: int
) -> DataFrame:
    rankings = [
        sort_fn(df, option, k).selectExpr(
            f"{quote(option)} AS sort_option", "seq", *df.columns
        )
        for option in options
    ]
    return union_all(rankings)
