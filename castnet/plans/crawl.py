"""Crawl maintenance jobs for page storage, link processing and coverage checks."""

from pyspark.sql import DataFrame, SparkSession

from castnet.operators import links, listings, pages, reports
from castnet.site import DEFAULT_SITE, SiteProfile
from castnet.sources.outputs import OutputFolder
from castnet.sources.pages import scan_pages
from castnet.sources.tables import read_captures, read_table


def load_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    file_format: str = "json",
) -> DataFrame:
    """Load a directory of captured pages (JSON Lines, Parquet or HTML) into a typed table.

    Writes `captures.parquet` for downstream jobs, and `unreadable_pages`. Returns the size and
    SHA-256 of each loaded page.
    """
    captures, unreadable = scan_pages(spark, data_dir, file_format)
    tables = {"captures.parquet": captures, "unreadable_pages": unreadable}
    loaded = OutputFolder(spark, output_dir).write_all(tables)["captures.parquet"]
    return loaded.selectExpr(
        "* EXCEPT (html)",
        "bigint(octet_length(html)) AS html_bytes",
        "sha2(html, 256) AS html_sha256",
    )


def compact_captures(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    site: SiteProfile = DEFAULT_SITE,
) -> DataFrame:
    """Compact the capture log to one page per URL, and return each URL's fetch history.

    Writes `latest_captures`, partitioned by `page_kind`. The source log is not modified.
    """
    captures = read_table(spark, data_dir, "captures")
    compacted = pages.compact_captures(captures, site)
    OutputFolder(spark, output_dir).write(
        "latest_captures", compacted, partition_by=["page_kind"]
    )
    return pages.summarize_fetch_history(captures, site)


def classify_pages(
    spark: SparkSession, data_dir: str, *, site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    """Classify each fetch by page kind, and flag end pages and missing profiles."""
    classified = pages.classify_pages(read_table(spark, data_dir, "captures"), site)
    return classified.select("page_id", "page_kind", "title", "status")


def listing_gaps(
    spark: SparkSession, data_dir: str, *, site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    """Find missing page ranges in each listing so they can be refetched."""
    return listings.listing_gaps(read_table(spark, data_dir, "captures"), site)


def card_reject_report(
    spark: SparkSession, data_dir: str, *, site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    """Report, per day, which missing fields cause the extractors to reject cards."""
    return reports.build_card_reject_report(read_captures(spark, data_dir), site)


def classify_links(
    spark: SparkSession, data_dir: str, *, site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    """Flag each extracted link as an album, preview, photo, profile, video or associated image."""
    return links.classify_links(_read_distinct_links(spark, data_dir), site)


def resolve_links(
    spark: SparkSession, data_dir: str, *, site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    """Resolve extracted links to absolute URLs and parse the slug and type from profile links."""
    raw_links = _read_distinct_links(spark, data_dir).filter("href IS NOT NULL")
    return links.resolve_links(raw_links, site).drop("href")


def crawl_frontier(
    spark: SparkSession, data_dir: str, *, site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    """List the video, album and preview pages that are linked but not yet captured."""
    link_records = read_table(spark, data_dir, "link_records")
    return links.crawl_frontier(
        link_records, read_table(spark, data_dir, "captures"), site
    )


def approx_sitewide_links(
    spark: SparkSession, data_dir: str, *, share: float = 0.002
) -> DataFrame:
    """Find navigation and promoted links that appear frequently across the site."""
    return links.find_sitewide_links(read_table(spark, data_dir, "link_records"), share)


def cast_link_audit(
    spark: SparkSession, data_dir: str, *, site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    """Reconcile the videos linked from each performer's pages with their cast credits."""
    link_records = read_table(spark, data_dir, "link_records")
    return links.cast_link_audit(
        link_records, read_table(spark, data_dir, "video_records"), site
    )


def _read_distinct_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_table(spark, data_dir, "link_records")
        .select("record_id", "href")
        .distinct()
    )
