"""Jobs that resolve requests for listings, video lists, videos and photos from captured pages."""

from pyspark.sql import DataFrame, SparkSession

from castnet.operators import details, listings, requests, video_lists
from castnet.operators.clean import filter_complete
from castnet.operators.extract import VIDEO_CARD_FIELDS
from castnet.operators.reduce import RECORD_ORDER, latest
from castnet.site import DEFAULT_SITE, SiteProfile
from castnet.sources.outputs import OutputFolder
from castnet.sources.tables import read_captures, read_table

_DETAIL_RECORD_COLUMNS = ("page_url", "status", *details.DETAIL_FIELDS)


def top_performer_videos(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    count: int = 11,
    *,
    site: SiteProfile = DEFAULT_SITE,
) -> DataFrame:
    """List the first `count` performers in the default listing with all their video links.

    Writes `top_performers` and `top_performer_videos`.
    """
    captures = read_captures(spark, data_dir)
    output = OutputFolder(spark, output_dir)
    performers = output.write(
        "top_performers", video_lists.list_top_performers(captures, site, count)
    )
    links = video_lists.top_performer_videos(performers, captures, site)
    return output.write("top_performer_videos", links)


def list_performers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    site: SiteProfile = DEFAULT_SITE,
) -> DataFrame:
    """Return sorted, paginated results for each performer listing request.

    Writes `listed_performers`.
    """
    results = listings.list_performers(
        *_read_requests_and_captures(spark, data_dir), site
    )
    return OutputFolder(spark, output_dir).write("listed_performers", results)


def list_videos(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    site: SiteProfile = DEFAULT_SITE,
) -> DataFrame:
    """Return the video cards for each video listing or search request.

    Writes `listed_videos`.
    """
    results = listings.list_videos(*_read_requests_and_captures(spark, data_dir), site)
    return OutputFolder(spark, output_dir).write("listed_videos", results)


def list_videos_full(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    site: SiteProfile = DEFAULT_SITE,
) -> DataFrame:
    """Return detail records instead of cards for video requests that ask for full data.

    Writes `listed_video_details`. Missing or malformed pages are flagged in `status`.
    """
    results = listings.list_videos(
        *_read_requests_and_captures(spark, data_dir), site, full_data=True
    )
    records = results.select("request_id", "seq", *_DETAIL_RECORD_COLUMNS)
    return OutputFolder(spark, output_dir).write("listed_video_details", records)


def album_photos(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    site: SiteProfile = DEFAULT_SITE,
) -> DataFrame:
    """Resolve each photo request to photo URLs via its listing, album and preview pages.

    Writes `album_photos`.
    """
    results = listings.list_album_photos(
        *_read_requests_and_captures(spark, data_dir), site
    )
    return OutputFolder(spark, output_dir).write("album_photos", results)


def take_listing(
    spark: SparkSession, data_dir: str, *, site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    """Resolve each video request from stored cards, for crawls that did not retain raw pages.

    Uses the latest card at each page position, dropping it if it is incomplete.
    """
    plans = requests.video_listing_plans(
        read_table(spark, data_dir, "listing_requests"), site
    )
    latest_cards = latest(
        read_table(spark, data_dir, "card_records"),
        ["listing_url", "pos"],
        RECORD_ORDER,
    )
    cards = filter_complete(latest_cards, VIDEO_CARD_FIELDS)
    return listings.paginate_listing(
        plans, cards.selectExpr("listing_url AS page_url", "pos", *VIDEO_CARD_FIELDS)
    )


def performer_videos(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    site: SiteProfile = DEFAULT_SITE,
) -> DataFrame:
    """List all video links for each requested performer, stopping at the end page.

    Writes `performer_videos`. Invalid lookups and missing profiles go to `rejected_lookups`.
    """
    lookups = read_table(spark, data_dir, "performer_lookups")
    links, rejects = video_lists.performer_videos(
        lookups, read_captures(spark, data_dir), site
    )
    tables = {"performer_videos": links, "rejected_lookups": rejects}
    return OutputFolder(spark, output_dir).write_all(tables)["performer_videos"]


def performer_lookup_status(
    spark: SparkSession, data_dir: str, *, site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    """Validate each performer lookup and report how much of its video list has been captured."""
    lookups = read_table(spark, data_dir, "performer_lookups")
    statuses = video_lists.resolve_performer_lookups(
        lookups, read_captures(spark, data_dir), site
    )
    return statuses.select("lookup_id", "list_url", "status", "usable_pages")


def truncate_at_end_page(
    spark: SparkSession, data_dir: str, *, site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    """Keep only the pages before the end page of each performer's captured video list."""
    pages = video_lists.extract_video_list_pages(
        read_table(spark, data_dir, "captures"), site
    )
    usable_pages = video_lists.truncate_at_end_page(pages)
    return usable_pages.select(
        "profile_type", "slug", "page_num", "page_id", "stop_page"
    )


def lookup_videos(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    site: SiteProfile = DEFAULT_SITE,
) -> DataFrame:
    """Return the detail record for each requested video URL or key.

    Writes `looked_up_videos`. Failed lookups report the reason in `status`.
    """
    lookups = read_table(spark, data_dir, "video_lookups")
    results = details.lookup_videos(lookups, read_captures(spark, data_dir), site)
    records = results.select("lookup_id", *_DETAIL_RECORD_COLUMNS)
    return OutputFolder(spark, output_dir).write("looked_up_videos", records)


def performer_listing_urls(
    spark: SparkSession, data_dir: str, *, site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    """Build the page URLs for each performer listing request."""
    return requests.performer_listing_urls(
        read_table(spark, data_dir, "listing_requests"), site
    )


def video_listing_urls(
    spark: SparkSession, data_dir: str, *, site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    """Build the browse or search URLs for each video request."""
    return requests.video_listing_urls(
        read_table(spark, data_dir, "listing_requests"), site
    )


def album_listing_urls(
    spark: SparkSession, data_dir: str, *, site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    """Build the album listing URLs for each photo request."""
    return requests.album_listing_urls(
        read_table(spark, data_dir, "listing_requests"), site
    )


def performer_video_urls(
    spark: SparkSession, data_dir: str, *, site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    """Build the video list URL for each performer lookup, or report its validation error."""
    list_urls = requests.build_performer_video_urls(
        read_table(spark, data_dir, "performer_lookups"), site
    )
    return list_urls.select("lookup_id", "list_url", "error")


def video_detail_urls(
    spark: SparkSession, data_dir: str, *, site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    """Build the page URL for each video lookup, or null if it has no video link or key."""
    detail_urls = requests.build_video_detail_urls(
        read_table(spark, data_dir, "video_lookups"), site
    )
    return detail_urls.select("lookup_id", "page_url")


def _read_requests_and_captures(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "listing_requests"), read_captures(
        spark, data_dir
    )
