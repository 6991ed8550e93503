"""Operators for performers' paginated video lists, which terminate at an end page."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from castnet.functions import markup, urls
from castnet.functions.literals import alias_columns, quote
from castnet.operators import extract
from castnet.operators.ordered import top_k
from castnet.operators.pages import (
    filter_successful_fetches,
    latest_captures,
    page_status_expr,
)
from castnet.operators.reduce import summarize, union_all
from castnet.operators.requests import build_performer_video_urls
from castnet.operators.skew import prefilter_by_keys, salted_join
from castnet.site import DEFAULT_SITE, SiteProfile
from castnet.sources.scratch import checkpoint, stage

LIST_KEYS = ("slug", "profile_type")

_LINK_COLUMNS = ("page_num", "pos", "video_url")


def extract_video_list_pages(
    captures: DataFrame,
    site: SiteProfile = DEFAULT_SITE,
    owners: DataFrame | None = None,
    with_links: bool = False,
) -> DataFrame:
    """Extract `slug`, `profile_type`, `page_num` and `status` from captured video list pages.

    If `owners` is given, its slugs are matched verbatim, even if they contain a slash, and most
    pages for other slugs are filtered out before parsing. `with_links` adds an `hrefs` column.
    """
    owner_exprs = urls.video_list_owner("page_url", site)
    pages = filter_successful_fetches(
        captures.filter(urls.is_video_list("url", site, owners is not None))
    )
    if owners is not None:
        pages = prefilter_by_keys(pages, owner_exprs["slug"], owners, "slug")
    link_exprs = {"hrefs": extract.extract_anchor_hrefs()} if with_links else {}
    title = expr(markup.title_element("html"))
    parsed = extract.parse_pages(
        pages, latest_captures, _title=title, **link_exprs
    ).selectExpr(
        *alias_columns(owner_exprs),
        f"{urls.page_number('page_url')} AS page_num",
        "page_id",
        f"{markup.element_text('_title')} AS title",
        *link_exprs,
    )
    return parsed.filter("page_num IS NOT NULL").selectExpr(
        "* EXCEPT (title)", f"{page_status_expr('title', site)} AS status"
    )


def with_stop_page(pages: DataFrame, keys: Sequence[str] = LIST_KEYS) -> DataFrame:
    """Add `stop_page` and `stop_status` from each list's lowest-numbered non-`ok` page, if any."""
    pages = checkpoint(pages)
    return salted_join(pages, _find_stop_pages(pages, keys), keys, "left")


def truncate_at_end_page(
    pages: DataFrame, keys: Sequence[str] = LIST_KEYS
) -> DataFrame:
    """Keep the pages before each list's `stop_page`, ignoring gaps in page numbers."""
    return _filter_before_stop_page(with_stop_page(pages, keys))


def resolve_performer_lookups(
    lookups: DataFrame, captures: DataFrame, site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    """Add each lookup's `list_url`, `status` and number of `usable_pages`.

    The status is `bad_name`, `bad_type`, `not_captured`, `end`, `missing_profile` or `unfinished`.
    """
    statuses = summarize(
        with_stop_page(extract_video_list_pages(captures, site, lookups)),
        LIST_KEYS,
        usable_pages="int(count_if(stop_page IS NULL OR page_num < stop_page))",
        status="coalesce(max(stop_status), 'unfinished')",
    )
    return salted_join(
        build_performer_video_urls(lookups, site), statuses, LIST_KEYS, "left"
    ).selectExpr(
        "* EXCEPT (error, status, usable_pages)",
        "coalesce(error, status, 'not_captured') AS status",
        "coalesce(usable_pages, 0) AS usable_pages",
    )


def performer_videos(
    lookups: DataFrame, captures: DataFrame, site: SiteProfile = DEFAULT_SITE
) -> tuple[DataFrame, DataFrame]:
    """Return `(links, rejects)` for the distinct performers in `lookups`.

    `links` contains every video link before a performer's stop page, including duplicates.
    `rejects` contains invalid names, invalid types and missing profiles, each with a `reason` and
    a `lookups` count.
    """
    lookup_counts = summarize(
        build_performer_video_urls(lookups, site),
        [*LIST_KEYS, "error"],
        lookups="count(*)",
    )
    pages = checkpoint(
        extract_video_list_pages(captures, site, lookups, with_links=True)
    )
    video_lists = _join_stop_pages(lookup_counts, pages)
    links = _video_links(video_lists, pages, site).select(*LIST_KEYS, *_LINK_COLUMNS)
    statuses = video_lists.selectExpr(
        *LIST_KEYS, "coalesce(error, stop_status) AS reason", "lookups"
    )
    return links, statuses.filter("reason != 'end'")


def list_top_performers(
    captures: DataFrame, site: SiteProfile = DEFAULT_SITE, count: int = 11
) -> DataFrame:
    """Return the default performer listing's first `count` complete cards, numbered by `seq`."""
    prefix = quote(f"{site.base_url}{site.performers_path}?page=")
    pages = captures.filter(
        f"startswith(url, {prefix}) AND {urls.page_prefix('url')} = {prefix}"
    )
    cards = extract.extract_performers(pages, site).selectExpr(
        f"{urls.page_number('page_url')} AS page_num", "pos", *extract.PERFORMER_FIELDS
    )
    top_cards = top_k(
        cards.filter("page_num IS NOT NULL"), [], ["page_num", "pos"], max(count, 1)
    )
    return top_cards.select("seq", *extract.PERFORMER_FIELDS)


def top_performer_videos(
    performers: DataFrame, captures: DataFrame, site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    """Join `list_top_performers` rows to their video links, with nulls where there are none."""
    ranked = performers.select("seq", *LIST_KEYS, "site_rank")
    pages = checkpoint(
        extract_video_list_pages(captures, site, ranked, with_links=True)
    )
    links = _video_links(_join_stop_pages(ranked, pages), pages, site)
    links = stage(links.select(*ranked.columns, *_LINK_COLUMNS))
    return union_all(
        [links, ranked.join(links.select("seq").distinct(), "seq", "left_anti")]
    )


def _join_stop_pages(video_lists: DataFrame, pages: DataFrame) -> DataFrame:
    return video_lists.join(_find_stop_pages(pages, LIST_KEYS), list(LIST_KEYS), "left")


def _find_stop_pages(pages: DataFrame, keys: Sequence[str]) -> DataFrame:
    return summarize(
        pages.filter("status != 'ok'"),
        keys,
        stop_page="min(page_num)",
        stop_status="min_by(status, page_num)",
    )


def _video_links(
    video_lists: DataFrame, pages: DataFrame, site: SiteProfile
) -> DataFrame:
    """Join each row of `video_lists` to the video links on its pages before `stop_page`."""
    usable_pages = _filter_before_stop_page(salted_join(pages, video_lists, LIST_KEYS))
    links = extract.explode_links(usable_pages).filter(
        f"startswith(href, {quote(site.video_link_prefix)})"
    )
    return links.selectExpr("*", f"{urls.absolute_url('href', site)} AS video_url")


def _filter_before_stop_page(pages: DataFrame) -> DataFrame:
    return pages.filter("stop_page IS NULL OR page_num < stop_page")
