"""Classify, resolve and analyse the extracted links."""

from pyspark.sql import DataFrame

from castnet.functions import urls
from castnet.functions.literals import quote
from castnet.operators.catalog import get_video_casts
from castnet.operators.reduce import summarize
from castnet.operators.skew import salted_join
from castnet.site import DEFAULT_SITE, SiteProfile
from castnet.sources.scratch import checkpoint


def classify_links(links: DataFrame, site: SiteProfile = DEFAULT_SITE) -> DataFrame:
    """Add a flag per link type. Flags overlap: video thumbnails also match as profile photos."""
    predicates = urls.link_predicates("href", site)
    return links.selectExpr(
        "*",
        *(
            f"coalesce({predicate}, false) AS {flag}"
            for flag, predicate in predicates.items()
        ),
    )


def resolve_links(links: DataFrame, site: SiteProfile = DEFAULT_SITE) -> DataFrame:
    """Add the absolute `url` and, for profile links, the `slug` and `profile_type`."""
    return links.selectExpr(
        "*",
        f"{urls.absolute_url('href', site)} AS url",
        f"{urls.profile_slug('href', site)} AS slug",
        f"{urls.profile_type('href', site)} AS profile_type",
    )


def crawl_frontier(
    links: DataFrame, captures: DataFrame, site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    """Return the linked video, album and preview pages that were never fetched successfully."""
    is_content = urls.has_kind("url", site, "video", "album", "preview")
    targets = links.selectExpr(
        f"{urls.absolute_url('href', site)} AS url", "page_url", "scraped_at"
    )
    link_stats = summarize(
        targets.filter(is_content),
        ["url"],
        linking_pages="count(DISTINCT page_url)",
        first_seen="min(scraped_at)",
    )
    fetch_stats = summarize(
        captures.filter(is_content),
        ["url"],
        fetches="count(DISTINCT page_id)",
        captured="bool_or(html IS NOT NULL)",
    )
    frontier = link_stats.join(fetch_stats, "url", "left").filter(
        "captured IS NOT TRUE"
    )
    return frontier.selectExpr(
        "url",
        f"{urls.page_kind('url', site)} AS page_kind",
        "linking_pages",
        "first_seen",
        "coalesce(fetches, 0) AS failed_fetches",
    )


def find_sitewide_links(links: DataFrame, min_support: float = 0.002) -> DataFrame:
    """Return `(href, link_count, total_links)` for hrefs making up at least `min_support` of links.

    A frequent-items sketch with `2 / min_support` counters finds the candidates. A second scan
    counts them exactly and puts all other hrefs in one bucket, so the long tail is never shuffled.
    """
    hashed = links.filter("href IS NOT NULL").selectExpr(
        "href", "xxhash64(href) AS href_hash"
    )
    candidates = hashed.freqItems(["href_hash"], min_support / 2).first()[0]
    is_candidate = (
        f"href_hash IN ({', '.join(f'{value}L' for value in candidates) or 'NULL'})"
    )
    masked_hrefs = hashed.selectExpr(f"if({is_candidate}, href, NULL) AS href")
    counts = checkpoint(summarize(masked_hrefs, ["href"], link_count="count(*)"))
    return counts.withColumn(
        "total_links", counts.selectExpr("sum(link_count)").scalar()
    ).filter(f"href IS NOT NULL AND link_count >= {min_support} * total_links")


def cast_link_audit(
    links: DataFrame, video_records: DataFrame, site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    """Reconcile the videos linked from each performer's pages with their cast credits."""
    on_video_list = urls.has_kind("page_url", site, "performer_videos")
    video_links = links.filter(
        f"{on_video_list} AND startswith(href, {quote(site.video_link_prefix)})"
    )
    video_links = video_links.selectExpr(
        f"{urls.video_list_owner('page_url', site)['slug']} AS slug",
        f"{urls.absolute_url('href', site)} AS url",
    )
    casts = get_video_casts(video_records)
    audit_counts = summarize(
        salted_join(checkpoint(video_links.distinct()), casts, ["url"], "left"),
        ["slug"],
        linked="count(*)",
        confirmed="count_if(array_contains(members, slug))",
        not_in_cast="count_if(NOT array_contains(members, slug))",
        unknown_videos="count_if(members IS NULL)",
    )
    credit_counts = summarize(
        casts.selectExpr("explode(members) AS slug"), ["slug"], videos="count(*)"
    )
    return audit_counts.join(credit_counts, "slug", "left").selectExpr(
        "* EXCEPT (videos)", "coalesce(videos, 0) - confirmed AS not_linked"
    )
