"""Completeness checks and parsing of display text into typed columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from castnet.functions import numbers, times, urls
from castnet.functions.literals import identifier, quote
from castnet.operators.reduce import RECORD_ORDER, pick_valid_values
from castnet.site import DEFAULT_SITE, SiteProfile

BADGES = ("verified", "trophy")


def all_not_null_expr(columns: Sequence[str]) -> str:
    """Build a SQL predicate that all columns are non-null. Zero, false and empty values pass."""
    return f"({' AND '.join(f'{identifier(name)} IS NOT NULL' for name in columns)})"


def missing_fields(columns: Sequence[str]) -> str:
    """Build a SQL expression listing the null columns alphabetically, separated by commas."""
    name_exprs = (
        f"if({identifier(name)} IS NULL, {quote(name)}, NULL)"
        for name in sorted(columns)
    )
    return f"concat_ws(',', {', '.join(name_exprs)})"


def filter_complete(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the records with no nulls in `columns`."""
    return records.filter(all_not_null_expr(columns))


def filter_incomplete(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the records that `filter_complete` drops, with a `missing_fields` column."""
    incomplete = records.filter(f"NOT {all_not_null_expr(columns)}")
    return incomplete.selectExpr("*", f"{missing_fields(columns)} AS missing_fields")


def normalize_counts(
    records: DataFrame,
    formats: Mapping[str, tuple[str, str]],
    suffixes: Mapping[str, int] = DEFAULT_SITE.count_suffixes,
) -> DataFrame:
    """Parse text into integer columns, each given in `formats` as `name: (source column, format)`.

    The formats are `plain` (`7`), `leading` (`7 Videos`), `abbreviated` (`4.1M Views`, with the
    multipliers in `suffixes`), `percent` (`87%`) and `grouped` (`1,037`).
    """
    parsers = {
        "plain": numbers.padded_integer,
        "leading": numbers.leading_integer,
        "abbreviated": lambda text: numbers.parse_abbreviated_count(text, suffixes),
        "percent": numbers.percent,
        "grouped": numbers.grouped_integer,
    }
    return records.withColumns(
        {
            name: expr(parsers[fmt](identifier(source)))
            for name, (source, fmt) in formats.items()
        }
    )


def normalize_times(
    records: DataFrame,
    duration_column: str = "duration",
    date_column: str = "upload_date",
) -> DataFrame:
    """Parse the duration and date text into `duration_seconds`, `clock_text` and `upload_day`."""
    with_duration = records.withColumn(
        "duration_seconds", expr(times.parse_duration(identifier(duration_column)))
    )
    return with_duration.selectExpr(
        "*",
        f"{times.format_duration('duration_seconds')} AS clock_text",
        f"{times.extract_first_date(identifier(date_column))} AS upload_day",
    )


def aggregate_badges(
    records: DataFrame, keys: Sequence[str], badges: Sequence[str] = BADGES
) -> DataFrame:
    """Return one row per key, with each badge true if any of the key's records has it."""
    return pick_valid_values(records, keys, order=(), flags=badges)


def pick_valid_profiles(
    records: DataFrame, site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    """Merge each performer's records, keeping first valid values, the latest rank and any badge."""
    first_valid = {
        "url": "url IS NOT NULL",
        "photo": urls.link_predicates("photo", site)["is_profile_photo"],
        "video_count": "video_count IS NOT NULL",
        "view_count": "view_count IS NOT NULL",
    }
    last_valid = {"site_rank": "site_rank IS NOT NULL"}
    profiles = pick_valid_values(
        records.filter("slug != ''"),
        ["slug"],
        RECORD_ORDER,
        first_valid,
        last_valid,
        BADGES,
    )
    return profiles.selectExpr(
        "*", f"{all_not_null_expr([*first_valid, *last_valid])} AS is_complete"
    )
