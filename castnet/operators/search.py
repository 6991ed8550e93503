"""Keyword search over the stored catalogue, and related search terms."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from castnet.functions import text
from castnet.operators.catalog import get_current_videos
from castnet.operators.ordered import range_join_spans, top_k, top_k_by_depth
from castnet.operators.pairs import count_cooccurrences
from castnet.operators.reduce import summarize
from castnet.operators.requests import (
    KEYWORDS_EXPR,
    QUANTITY_EXPR,
    production_facet_expr,
    search_text_expr,
    sort_option_expr,
)
from castnet.operators.skew import prefilter_by_keys, salted_join
from castnet.site import DEFAULT_SITE, SiteProfile
from castnet.sources.scratch import checkpoint, stage

SEARCHED_COLUMNS = ("title", "production", "tags", "categories")
SEARCHES_PER_WORD = 16

_SORT_MEASURE_EXPR = """CASE sort_word
    WHEN 'recent' THEN unix_date(upload_day)
    WHEN 'view' THEN accurate_views
    WHEN 'rate' THEN rating
    WHEN 'long' THEN duration_seconds END"""


def search_videos(
    requests: DataFrame, videos: DataFrame, site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    """Return `(request_id, seq, url, title, total_matches)` for each video request with keywords.

    `videos` is the output of `compute_video_measures` with the `SEARCHED_COLUMNS`. A video matches
    if it has the requested facet and every search term appears in its title, tags or categories.
    Identical searches are deduplicated and evaluated once.
    """
    search_requests = requests.filter(
        f"kind = 'videos' AND size({KEYWORDS_EXPR}) > 0"
    ).selectExpr(
        "request_id",
        f"{QUANTITY_EXPR} AS wanted",
        f"{text.words(search_text_expr(site))} AS terms",
        f"{production_facet_expr(site)} AS facet",
        f"{sort_option_expr({word: word for word in site.search_sorts})} AS sort_word",
        "to_json(array(facet, sort_word) || terms) AS search",
    )
    search_requests = checkpoint(search_requests)
    searches = summarize(
        search_requests, ["search", "terms", "facet", "sort_word"], depth="max(wanted)"
    )
    tokens_expr = text.words("concat_ws(' ', title, tags, categories)")
    videos = stage(
        videos.selectExpr("* EXCEPT (tags, categories)", f"{tokens_expr} AS words")
    )
    matches = stage(_find_matching_videos(searches, videos))
    match_counts = summarize(matches, ["search"], total_matches="count(*)")
    result_ranges = checkpoint(
        salted_join(
            search_requests.select("request_id", "search", "wanted"),
            match_counts,
            ["search"],
        ).selectExpr(
            "*", "1 AS first_number", "least(wanted, total_matches) AS last_number"
        )
    )
    hits = top_k_by_depth(matches, ["search"], [desc("measure"), "url"], "depth")
    hits_with_title = hits.join(videos.select("url", "title"), "url").selectExpr(
        "*", "seq AS number"
    )
    results = range_join_spans(result_ranges, hits_with_title, ["search"])
    return results.select("request_id", "seq", "url", "title", "total_matches")


def _find_matching_videos(searches: DataFrame, videos: DataFrame) -> DataFrame:
    """Look up each search's rarest term in an inverted index, then filter on the other criteria.

    Every video is also indexed under the empty string to support searches with no terms.
    """
    search_terms = searches.selectExpr(
        "*", "explode(if(size(terms) = 0, array(''), terms)) AS word"
    )
    inverted_index = videos.selectExpr("url", "explode(array('') || words) AS word")
    postings = stage(prefilter_by_keys(inverted_index, "word", search_terms, "word"))
    doc_frequencies = summarize(postings, ["word"], frequency="count(*)")
    rarest_terms = summarize(
        salted_join(search_terms, doc_frequencies, ["word"], "left"),
        searches.columns,
        word="min(struct(frequency, word)).word",
    )
    return (
        salted_join(postings, rarest_terms, ["word"], fan_out=SEARCHES_PER_WORD)
        .join(videos, "url")
        .filter(
            "(facet IS NULL OR facet = production) AND size(array_except(terms, words)) = 0"
        )
        .selectExpr("search", "depth", "url", f"{_SORT_MEASURE_EXPR} AS measure")
    )


def related_tags(video_records: DataFrame, k: int = 10) -> DataFrame:
    """Return the `k` most frequently co-occurring tags for each tag, with each pair's `lift`."""
    video_tags = checkpoint(
        get_current_videos(video_records, "tags").selectExpr(
            f"{text.normalize_labels('tags')} AS tags"
        )
    )
    pairs = count_cooccurrences(video_tags, "tags").selectExpr(
        "stack(2, src, dst, dst, src) AS (tag_name, related_tag)",
        "weight AS shared_videos",
    )
    top_pairs = checkpoint(
        top_k(pairs, ["tag_name"], [desc("shared_videos"), "related_tag"], k)
    )
    tag_counts = summarize(
        video_tags.selectExpr("explode(tags) AS tag_name"), ["tag_name"], own="count(*)"
    )
    pairs_with_counts = salted_join(
        top_pairs, tag_counts.toDF("related_tag", "other"), ["related_tag"]
    )
    return pairs_with_counts.join(tag_counts, "tag_name").selectExpr(
        "tag_name",
        "seq",
        "related_tag",
        "shared_videos",
        f"double(shared_videos) * {video_tags.count()} / (double(own) * other) AS lift",
    )
