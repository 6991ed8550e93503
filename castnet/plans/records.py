"""Jobs that validate, normalise and reconcile the scraped records."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from castnet.operators import catalog, clean, history, matching
from castnet.operators.extract import VIDEO_CARD_FIELDS
from castnet.site import DEFAULT_SITE, SiteProfile
from castnet.sources.outputs import OutputFolder
from castnet.sources.tables import read_table


def filter_complete_cards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the stored video cards that have all required fields and quarantine the rest.

    Writes `complete_cards`, and `incomplete_cards` with the names of the missing fields.
    """
    cards = read_table(spark, data_dir, "card_records").distinct()
    tables = {
        "complete_cards": clean.filter_complete(cards, VIDEO_CARD_FIELDS),
        "incomplete_cards": clean.filter_incomplete(cards, VIDEO_CARD_FIELDS),
    }
    return OutputFolder(spark, output_dir).write_all(tables)["complete_cards"]


def pick_valid_profiles(
    spark: SparkSession, data_dir: str, *, site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    """Consolidate each performer's records into one profile, resolving each field separately."""
    return clean.pick_valid_profiles(
        read_table(spark, data_dir, "performer_records"), site
    )


def aggregate_badges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the badges that appear in any of each performer's records."""
    records = read_table(spark, data_dir, "performer_records").filter("slug != ''")
    return clean.aggregate_badges(records, ["slug"])


def normalize_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    suffixes: Mapping[str, int] = DEFAULT_SITE.count_suffixes,
) -> DataFrame:
    """Parse the formatted view and like counts of the video records into integers.

    `suffixes` maps each abbreviation to its multiplier. Columns ending in `_k` also accept `K`.
    """
    records = read_table(spark, data_dir, "video_records")
    raw_counts = records.select("record_id", "views_text", "likes", "accurate_likes")
    strict_specs = {"shown_views": ("views_text", "abbreviated")}
    lenient_specs = {
        "shown_views_k": ("views_text", "abbreviated"),
        "shown_likes_k": ("likes", "abbreviated"),
        "exact_likes": ("accurate_likes", "grouped"),
    }
    counts = clean.normalize_counts(raw_counts, strict_specs, suffixes)
    counts = clean.normalize_counts(counts, lenient_specs, {"K": 1000, **suffixes})
    return counts.select("record_id", *strict_specs, *lenient_specs).distinct()


def normalize_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the duration and upload date strings of the video records into seconds and dates."""
    normalized = clean.normalize_times(read_table(spark, data_dir, "video_records"))
    return normalized.select(
        "record_id", "duration_seconds", "clock_text", "upload_day"
    ).distinct()


def latest_performers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load a third-party performer directory, keeping the latest entry for each name.

    Writes `directory` and `unusable_entries`.
    """
    entries = catalog.parse_directory(read_table(spark, data_dir, "directory_entries"))
    tables = {
        "directory": catalog.get_latest_directory_entries(entries),
        "unusable_entries": entries.filter("star_name IS NULL").select(
            "entry_id", "payload"
        ),
    }
    return OutputFolder(spark, output_dir).write_all(tables)["directory"]


def performer_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the history of each performer's type and badges as validity periods (SCD Type 2).

    Writes `performer_history`.
    """
    periods = history.performer_history(
        read_table(spark, data_dir, "performer_records")
    )
    return OutputFolder(spark, output_dir).write("performer_history", periods)


def restore_video_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each detail record's rating from the latest preceding listing card (as-of join)."""
    cards = read_table(spark, data_dir, "card_records")
    return history.restore_video_ratings(
        read_table(spark, data_dir, "video_records"), cards
    )


def match_cast_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match cast names to profiles, suggesting a fuzzy match for single-character typos."""
    casts = catalog.get_video_casts(read_table(spark, data_dir, "video_records"))
    return matching.match_cast_names(
        casts, read_table(spark, data_dir, "performer_records")
    )
