"""Streaming jobs that process all currently available files and then stop.

Rerunning a job with the same `output_dir` processes only new files. To run one continuously, build
it from `castnet.streaming` and call `start` instead of `drain`.
"""

from pyspark.sql import DataFrame, SparkSession

from castnet.site import DEFAULT_SITE, SiteProfile
from castnet.sources.outputs import OutputFolder
from castnet.sources.tables import read_captures, read_table, stream_table
from castnet.streaming import feeds, registers


def stream_performer_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    site: SiteProfile = DEFAULT_SITE,
) -> DataFrame:
    """Emit performer records as listing pages arrive."""
    stream_df = stream_table(spark, data_dir, "captures")
    return feeds.performer_feed(
        stream_df, OutputFolder(spark, output_dir), site
    ).drain()


def stream_video_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    full_data: bool = False,
    site: SiteProfile = DEFAULT_SITE,
) -> DataFrame:
    """Emit each incoming video card enriched with details, or the full record if `full_data`."""
    stream_df = stream_table(spark, data_dir, "captures")
    static_df = read_captures(spark, data_dir)
    output = OutputFolder(spark, output_dir)
    return feeds.video_feed(stream_df, static_df, output, site, full_data).drain()


def stream_photo_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    site: SiteProfile = DEFAULT_SITE,
) -> DataFrame:
    """Emit full photo URLs as album listing pages arrive."""
    stream_df = stream_table(spark, data_dir, "captures")
    static_df = read_captures(spark, data_dir)
    return feeds.photo_feed(
        stream_df, static_df, OutputFolder(spark, output_dir), site
    ).drain()


def stream_request_feeds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    site: SiteProfile = DEFAULT_SITE,
) -> DataFrame:
    """Stream results for each unbounded request, using its keywords, sort order and start page."""
    stream_df = stream_table(spark, data_dir, "captures")
    static_df = read_captures(spark, data_dir)
    requests = read_table(spark, data_dir, "listing_requests")
    output = OutputFolder(spark, output_dir)
    return feeds.request_feeds(stream_df, static_df, requests, output, site).drain()


def stream_capture_health(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    site: SiteProfile = DEFAULT_SITE,
) -> DataFrame:
    """Monitor a crawl with hourly counts of fetches, failures, rate-limit pages and end pages."""
    stream_df = stream_table(spark, data_dir, "captures")
    return registers.capture_health(
        stream_df, OutputFolder(spark, output_dir), site
    ).drain()


def stream_upsert_performers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert a stream of performer records into the table of current performers."""
    records = stream_table(spark, data_dir, "performer_records")
    return registers.upsert_performers(records, OutputFolder(spark, output_dir)).drain()


def stream_new_videos(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the card stream into a table with the earliest record for each video."""
    cards = stream_table(spark, data_dir, "card_records")
    return registers.new_videos(cards, OutputFolder(spark, output_dir)).drain()


def stream_coappearance_edges(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the network incrementally as video records arrive, adding and retracting edges."""
    records = stream_table(spark, data_dir, "video_records")
    return registers.coappearance_edges(
        records, OutputFolder(spark, output_dir)
    ).drain()
