"""Catalogue summaries and crawl data quality reports."""

from pyspark.sql import DataFrame

from castnet.functions import text, times
from castnet.operators import extract
from castnet.operators.catalog import get_current_performers, get_current_videos
from castnet.operators.clean import missing_fields
from castnet.operators.ordered import OrderedGroups
from castnet.operators.pages import distinct_captures
from castnet.operators.pairs import count_cooccurrences
from castnet.operators.reduce import summarize, union_all
from castnet.operators.skew import Salting, salted_join
from castnet.site import DEFAULT_SITE, SiteProfile
from castnet.sources.scratch import checkpoint, stage

# 2**14 registers give a standard error of 0.8%.
SKETCH_BITS = 14
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def build_card_reject_report(
    captures: DataFrame, site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    """Count cards by day, page kind and missing fields. A spike indicates a markup change."""
    extractors = {
        "performer_listing": (extract.performer_cards, extract.PERFORMER_REQUIRED),
        "video_listing": (extract.video_cards, extract.VIDEO_CARD_REQUIRED),
    }
    card_dfs = [
        extract_cards(captures, site, distinct_captures).selectExpr(
            f"{times.utc_day('fetched_at')} AS fetch_day",
            f"'{kind}' AS page_kind",
            f"{missing_fields(required_fields)} AS missing_fields",
            "page_id",
        )
        for kind, (extract_cards, required_fields) in extractors.items()
    ]
    return summarize(
        union_all(card_dfs),
        ["fetch_day", "page_kind", "missing_fields"],
        cards="count(*)",
        page_count="count(DISTINCT page_id)",
    )


def category_rollup(video_records: DataFrame) -> DataFrame:
    """Aggregate videos, views and duration by category and upload year, with subtotals by `grain`.

    A video counts under each of its categories. Yearly and grand totals use only its first
    category to avoid double counting.
    """
    columns = "categories", "upload_date", "duration", "production", "accurate_views"
    videos = get_current_videos(video_records, *columns).selectExpr(
        "*",
        f"year({times.extract_first_date('upload_date')}) AS year",
        f"{times.parse_duration('duration')} AS seconds",
    )
    video_categories = videos.selectExpr(
        "*",
        f"posexplode_outer({text.normalize_labels('categories')}) AS (place, label)",
    ).selectExpr("*", "coalesce(place, 0) = 0 AS is_first")
    base_totals = summarize(
        video_categories,
        ["label", "year", "is_first"],
        videos="count(*)",
        professional="count_if(production = 'professional')",
        views="sum(accurate_views)",
        seconds="sum(seconds)",
        timed="count(seconds)",
    )
    grains = base_totals.selectExpr(
        "*",
        """stack(4, 'category_year', label, year, 'category', label, NULL,
                    'year', NULL, year, 'total', NULL, NULL) AS (grain, category, upload_year)""",
    )
    return summarize(
        grains.filter("is_first OR startswith(grain, 'category')"),
        ["grain", "category", "upload_year"],
        videos="sum(videos)",
        professional_videos="sum(professional)",
        total_views="coalesce(sum(views), 0)",
        mean_seconds="try_divide(sum(seconds), sum(timed))",
    )


def performer_scorecard(
    performer_records: DataFrame, video_records: DataFrame
) -> DataFrame:
    """Return catalogue metrics and the site-reported video count for each known performer."""
    columns = "performers", "categories", "upload_date", "author", "accurate_views"
    videos = checkpoint(
        get_current_videos(video_records, *columns).selectExpr(
            f"{text.cast_slugs('performers')} AS members",
            f"{text.normalize_labels('categories')} AS categories",
            f"{times.extract_first_date('upload_date')} AS upload_day",
            "author",
            "accurate_views AS views",
        )
    )
    credits = videos.selectExpr("explode(members) AS slug", "* EXCEPT (members)")
    totals = summarize(
        credits,
        ["slug"],
        videos="count(*)",
        total_views="sum(views)",
        first_upload="min(upload_day)",
        last_upload="max(upload_day)",
        authors="count(DISTINCT author)",
    )
    edge_endpoints = count_cooccurrences(videos, "members").selectExpr(
        "explode(array(src, dst)) AS slug"
    )
    performer_categories = credits.selectExpr("slug", "explode(categories) AS category")
    top_categories = summarize(
        summarize(performer_categories, ["slug", "category"], videos="count(*)"),
        ["slug"],
        top_category="min(struct(-videos, category)).category",
    )
    scorecard = get_current_performers(performer_records, "video_count")
    for measures in (
        totals,
        _compute_median_views(credits),
        summarize(edge_endpoints, ["slug"], partners="count(*)"),
        top_categories,
    ):
        scorecard = scorecard.join(measures, "slug", "left")
    return scorecard.fillna(
        0, ["videos", "total_views", "authors", "partners"]
    ).selectExpr(
        "slug",
        "video_count AS claimed_videos",
        "videos",
        "total_views",
        "median_views",
        "first_upload",
        "last_upload",
        "authors",
        "partners",
        "top_category",
    )


def _compute_median_views(credits: DataFrame) -> DataFrame:
    """Compute exact median views per slug. Spark's built-in would buffer all of a slug's values."""
    counts = summarize(
        credits.filter("views IS NOT NULL"), ["slug", "views"], copies="count(*)"
    )
    ordered_counts = OrderedGroups.of(counts, ["slug"], ["views"])
    cumulative_counts = Salting.measure(ordered_counts.rows(), ["slug"]).join(
        ordered_counts.running("through", "sum", "copies").rows(),
        summarize(ordered_counts.rows(), ["slug"], total="sum(copies)"),
        ["slug"],
    )
    median_rows = cumulative_counts.filter(
        "total BETWEEN 2 * (through - copies) AND 2 * through"
    )
    return summarize(median_rows, ["slug"], median_views="avg(views)")


def estimate_category_reach(video_records: DataFrame) -> DataFrame:
    """Estimate distinct videos, performers and authors per category, by UTC month and overall.

    The overall (`all`) figures merge the monthly HyperLogLog sketches, so records are read once.
    """
    kinds = ("videos", "performers", "authors")
    category_records = video_records.selectExpr(
        f"{text.normalize_labels('categories')} AS categories",
        f"left(string({times.utc_day('scraped_at')}), 7) AS month",
        f"array(url, author) || {text.cast_slugs('performers')} AS subjects",
    ).selectExpr("explode_outer(categories) AS category", "month", "subjects")
    entities = category_records.filter("category IS NOT NULL").selectExpr(
        "category", "month", "posexplode_outer(subjects) AS (place, subject)"
    )
    entities_with_kind = entities.selectExpr(
        "*",
        "CASE place WHEN 0 THEN 'videos' WHEN 1 THEN 'authors' ELSE 'performers' END AS kind",
    )
    # Hash the values first because the sketch ignores empty strings.
    sketch_expr = (
        f"hll_sketch_agg(if(subject IS NULL, NULL, xxhash64(subject)), {SKETCH_BITS})"
    )
    period_sketches = summarize(
        entities_with_kind, ["category", "month", "kind"], sketch=sketch_expr
    ).selectExpr("*", "explode(array(month, 'all')) AS scrape_month")
    estimate_exprs = {
        kind: f"hll_sketch_estimate(hll_union_agg(if(kind = '{kind}', sketch, NULL)))"
        for kind in kinds
    }
    return summarize(period_sketches, ["category", "scrape_month"], **estimate_exprs)


def estimate_view_quantiles(video_records: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of current video views per category.

    The sketch uses doubles, so up to a thousand large counts can round to the same value. A second
    pass selects among those by rank, so each result is an observed view count.
    """
    videos = get_current_videos(video_records, "accurate_views", "categories")
    category_views = videos.filter("accurate_views IS NOT NULL").selectExpr(
        f"explode({text.normalize_labels('categories')}) AS category",
        "accurate_views AS views",
    )
    category_views = stage(category_views)
    probabilities = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    probabilities_sql = ", ".join(map(str, probabilities.values()))
    sketch_expr = f"approx_percentile(double(views), array({probabilities_sql}), {QUANTILE_ACCURACY})"
    with_estimates = salted_join(
        category_views,
        summarize(category_views, ["category"], q=sketch_expr),
        ["category"],
    )
    # Counts that match no estimate only need to be bucketed by how many estimates they exceed.
    buckets = with_estimates.selectExpr(
        "category",
        "size(filter(q, e -> e < double(views))) AS above",
        "if(array_contains(q, double(views)), views, NULL) AS views",
    )
    histograms = summarize(
        summarize(buckets, buckets.columns, n="count(*)"),
        ["category"],
        videos="sum(n)",
        steps="sort_array(collect_list(struct(above, views, n)))",
    )
    # Select the matching view count whose rank range is closest to the target rank.
    nearest_rank_template = """aggregate(
        steps,
        struct(0L AS seen, struct(double('inf') AS gap, 0L AS views) AS best),
        (sofar, s) -> struct(sofar.seen + s.n, if(s.views IS NULL, sofar.best, least(
            sofar.best,
            struct(greatest(sofar.seen + 1 - {0} * videos, {0} * videos - sofar.seen - s.n) AS gap,
                   s.views AS views))))).best.views"""
    quantile_exprs = (
        f"{nearest_rank_template.format(f'{p}D')} AS {name}"
        for name, p in probabilities.items()
    )
    return histograms.selectExpr("category", "videos", *quantile_exprs)
