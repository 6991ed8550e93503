"""Input table schemas and readers. Each table is a `NAME.parquet` file or directory in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "captures": "page_id bigint, url string, fetched_at timestamp, html string",
    "pages": "page_id bigint, url string, html string",
    "listing_requests": """
        request_id bigint, kind string, keywords array<string>, sort_by string, page int,
        last_page int, quantity int, infinity boolean, full_data boolean""",
    "performer_lookups": "lookup_id bigint, slug string, profile_type string",
    "video_lookups": "lookup_id bigint, url string, viewkey string",
    "performer_records": """
        record_id bigint, scraped_at timestamp, slug string, site_rank int, profile_type string,
        video_count int, view_count bigint, verified boolean, trophy boolean, url string,
        photo string""",
    "video_records": """
        record_id bigint, scraped_at timestamp, url string, title string, author string,
        duration string, upload_date string, views_text string, accurate_views bigint,
        loaded string, likes string, accurate_likes string, production string,
        performers array<string>, categories array<string>, tags array<string>, img_url string""",
    "card_records": """
        record_id bigint, scraped_at timestamp, listing_url string, pos int, url string,
        title string, rating int, duration string, img_url string""",
    "link_records": "record_id bigint, scraped_at timestamp, page_url string, pos int, href string",
    "directory_entries": "entry_id bigint, payload string",
    "connection_requests": "request_id bigint, from_slug string, to_slug string, max_hops int",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the capture log. Pages are parsed in the scan stage, with one task per input split.

    HTML compresses well, so splits are costly; tune them with `spark.sql.files.maxPartitionBytes`.
    """
    return read_table(spark, data_dir, "captures")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read an input table as a file stream, regardless of file age."""
    # A glob pattern can match a single file, whereas a plain path must be a directory.
    pattern = f"{data_dir}/{{{name}.parquet}}"
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # By default Spark ignores files over a week older than the newest, which could skip backfills.
    return reader.option("maxFileAge", "365000d").parquet(pattern)
