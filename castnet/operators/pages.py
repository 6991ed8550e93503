"""Deduplication, classification and compaction of the capture log."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from castnet.functions import markup, urls
from castnet.functions.literals import quote
from castnet.functions.times import utc_day
from castnet.operators.reduce import CAPTURE_ORDER, latest, summarize
from castnet.site import DEFAULT_SITE, SiteProfile

# Selects which captures to keep. It is applied to the extracted fields rather than the raw
# captures to avoid shuffling HTML.
CaptureSelector = Callable[[DataFrame], DataFrame]


def latest_captures(pages: DataFrame) -> DataFrame:
    """Return the latest capture for each URL."""
    return latest(pages, ["page_url"], CAPTURE_ORDER)


def daily_captures(pages: DataFrame) -> DataFrame:
    """Return the latest capture for each URL and UTC day."""
    pages_with_day = pages.selectExpr("*", f"{utc_day('fetched_at')} AS _day")
    return latest(pages_with_day, ["page_url", "_day"], CAPTURE_ORDER).drop("_day")


def distinct_captures(pages: DataFrame) -> DataFrame:
    """Deduplicate redelivered captures by `page_id`. Also supports streaming DataFrames."""
    return pages.dropDuplicates(["page_id"])


def all_rows(pages: DataFrame) -> DataFrame:
    """Return all rows unchanged, for tables that are already deduplicated."""
    return pages


def filter_successful_fetches(
    captures: DataFrame, site: SiteProfile = DEFAULT_SITE, *kinds: str
) -> DataFrame:
    """Return successful fetches of `kinds` (all by default), with `url` renamed to `page_url`."""
    kind_filter = urls.has_kind("url", site, *kinds) if kinds else "true"
    return captures.filter(f"html IS NOT NULL AND {kind_filter}").withColumnRenamed(
        "url", "page_url"
    )


def page_status_expr(title: str, site: SiteProfile) -> str:
    """Build SQL that classifies a page by its title as `end`, `missing_profile` or `ok`."""
    return f"""CASE
        WHEN contains({title}, {quote(site.end_title)}) THEN 'end'
        WHEN startswith({title}, {quote(site.missing_profile_title)}) THEN 'missing_profile'
        ELSE 'ok' END"""


def classify_pages(captures: DataFrame, site: SiteProfile = DEFAULT_SITE) -> DataFrame:
    """Return each distinct fetch with its kind, size, title and status (`failed` if no HTML)."""
    fetches = captures.selectExpr(
        "page_id",
        "fetched_at",
        f"{urls.page_kind('url', site)} AS page_kind",
        "octet_length(html) AS html_bytes",
        f"{markup.title_element('html')} AS _title",
    )
    fetches_with_title = distinct_captures(fetches).selectExpr(
        "* EXCEPT (_title)", f"{markup.element_text('_title')} AS title"
    )
    status_expr = f"if(html_bytes IS NULL, 'failed', {page_status_expr('title', site)})"
    return fetches_with_title.selectExpr("*", f"{status_expr} AS status")


def compact_captures(
    captures: DataFrame, site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    """Return the latest successful capture for each URL, with all columns plus `page_kind`."""
    latest_successful = latest(
        captures.filter("html IS NOT NULL"), ["url"], CAPTURE_ORDER
    )
    return latest_successful.selectExpr(
        *captures.columns, f"{urls.page_kind('url', site)} AS page_kind"
    )


def summarize_fetch_history(
    captures: DataFrame, site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    """Return each URL's latest successful capture and its fetch, failure and variant counts."""
    fetches = captures.selectExpr(
        "url", "page_id", "fetched_at", "sha2(html, 256) AS digest"
    )
    variants = summarize(
        fetches.distinct(),
        ["url", "digest"],
        fetches="count(*)",
        newest="max(struct(fetched_at, page_id))",
    )
    history = summarize(
        variants,
        ["url"],
        kept="max(newest) FILTER (WHERE digest IS NOT NULL)",
        fetches="sum(fetches)",
        failures="sum(if(digest IS NULL, fetches, 0))",
        variants="count(digest)",
    )
    return history.selectExpr(
        "url",
        f"{urls.page_kind('url', site)} AS page_kind",
        "kept.page_id",
        "kept.fetched_at",
        "* EXCEPT (url, kept)",
    )
