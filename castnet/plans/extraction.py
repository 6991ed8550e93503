"""Jobs that extract tables from captured pages, using each URL's latest capture unless noted."""

from pyspark.sql import DataFrame, SparkSession

from castnet.operators import details, extract, pages
from castnet.site import DEFAULT_SITE, SiteProfile
from castnet.sources.tables import read_captures, read_table


def extract_links(
    spark: SparkSession, data_dir: str, *, pattern: str | None = None
) -> DataFrame:
    """Extract all anchor links from catalog pages and general web pages into one table."""
    capture_links = extract.extract_links(read_captures(spark, data_dir), pattern)
    page_links = extract.extract_links(
        read_table(spark, data_dir, "pages"), pattern, pages.all_rows
    )
    columns = "page_id", "pos", "href"
    return capture_links.selectExpr("'captures' AS origin", *columns).unionByName(
        page_links.selectExpr("'pages' AS origin", *columns)
    )


def extract_blocks(
    spark: SparkSession,
    data_dir: str,
    *,
    container: str | None = "nav",
    item: str = "li"
) -> DataFrame:
    """Extract the items in each general web page's first container (`nav` by default)."""
    blocks = extract.extract_blocks(
        read_table(spark, data_dir, "pages"), container, item
    )
    return blocks.select("page_id", "pos", "block_text", "href")


def extract_performers(
    spark: SparkSession, data_dir: str, *, site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    """Extract complete cards from all performer listings."""
    cards = extract.extract_performers(read_captures(spark, data_dir), site)
    return cards.select("page_id", "pos", *extract.PERFORMER_FIELDS)


def extract_video_cards(
    spark: SparkSession, data_dir: str, *, site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    """Extract complete cards from all video listings and search results."""
    cards = extract.extract_video_cards(read_captures(spark, data_dir), site)
    return cards.select("page_id", "pos", *extract.VIDEO_CARD_FIELDS)


def extract_page_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title, canonical link and preload link from each page's `<head>`."""
    heads = details.extract_page_head(read_captures(spark, data_dir))
    return heads.select("page_id", *details.HEAD_FIELDS)


def extract_structured_data(
    spark: SparkSession, data_dir: str, *, site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    """Extract author, duration, upload date and exact view count from video pages' JSON-LD."""
    records = details.extract_structured_data(read_captures(spark, data_dir), site)
    return records.select("page_id", *details.STRUCTURED_FIELDS)


def extract_engagement(
    spark: SparkSession, data_dir: str, *, site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    """Extract the view, age and like counters from each video page's player."""
    records = details.extract_engagement(read_captures(spark, data_dir), site)
    return records.select("page_id", *details.ENGAGEMENT_FIELDS)


def extract_video_labels(
    spark: SparkSession, data_dir: str, *, site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    """Extract the production label, cast, categories and tags from each video page's player."""
    records = details.extract_video_labels(read_captures(spark, data_dir), site)
    return records.select("page_id", *details.LABEL_FIELDS)


def extract_video_details(
    spark: SparkSession, data_dir: str, *, site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    """Extract each video page's full record, flagging malformed pages instead of failing."""
    records = details.extract_video_details(read_captures(spark, data_dir), site)
    fields = *details.DETAIL_FIELDS, *details.PLACEHOLDER_FIELDS
    return records.select("page_id", "page_url", "status", *fields)


def enrich_video_cards(
    spark: SparkSession, data_dir: str, *, site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    """Return the video detail record for each complete card in the video listings."""
    captures = read_captures(spark, data_dir)
    cards = extract.extract_video_cards(captures, site).select("page_id", "pos", "url")
    enriched = details.enrich_video_cards(cards, captures, site)
    return enriched.select(
        "page_id", "pos", "page_url", "status", *details.DETAIL_FIELDS
    )


def extract_albums(
    spark: SparkSession, data_dir: str, *, site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    """Extract album links from all album listings."""
    albums = extract.extract_albums(read_captures(spark, data_dir), site)
    return albums.select("page_id", "pos", "album_url")


def extract_album_previews(
    spark: SparkSession, data_dir: str, *, site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    """Extract all photo preview links from each album."""
    return extract.extract_album_previews(read_table(spark, data_dir, "captures"), site)


def extract_photo_urls(
    spark: SparkSession, data_dir: str, *, site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    """Extract the full-size photo URL from each preview page."""
    return extract.extract_photo_urls(read_table(spark, data_dir, "captures"), site)
