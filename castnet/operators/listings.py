"""Resolve paginated listing requests against captured pages in a single batch job."""

from pyspark.sql import DataFrame

from castnet.functions import urls
from castnet.functions.literals import quote_identifiers
from castnet.operators import extract
from castnet.operators.details import enrich_video_cards
from castnet.operators.ordered import OrderedGroups, range_join_spans
from castnet.operators.reduce import summarize, union_all
from castnet.operators.requests import (
    album_listing_plans,
    performer_listing_plans,
    video_listing_plans,
)
from castnet.operators.skew import prefilter_by_keys, salted_join
from castnet.site import DEFAULT_SITE, SiteProfile
from castnet.sources.scratch import checkpoint, stage

MAX_PAGE_NUMBER = 2**31 - 1
PHOTOS_PER_ALBUM = 16


def paginate_listing(
    plans: DataFrame, items: DataFrame, position: str = "pos"
) -> DataFrame:
    """Return each plan's requested items as `(request_id, seq, page_num)` plus the item columns.

    `page_url` identifies each item's page, and `position` orders the items within a page. Missing
    or empty pages are skipped.

    Joining plans to items on the listing would pair each request for a popular listing with all of
    its items. Instead, each plan adds two sentinel rows to the items, before its first page and
    after its last. One running count then numbers the items and gives each plan its row range.
    """
    item_columns = quote_identifiers(
        name for name in items.columns if name != "page_url"
    )
    item_rows = items.selectExpr(
        f"{urls.page_prefix('page_url')} AS listing",
        f"{urls.page_number('page_url')} AS page_num",
        "0 AS side",
        f"{position} AS position",
        f"struct({item_columns}) AS item",
    ).filter("page_num IS NOT NULL")
    bounds_expr = f"stack(2, first_page, -1, coalesce(last_page, {MAX_PAGE_NUMBER}), 1)"
    sentinel_rows = plans.selectExpr(
        "listing", "request_id", "wanted", f"{bounds_expr} AS (page_num, side)"
    )
    order = ["page_num", "side", "position", "request_id"]
    groups = OrderedGroups.of(union_all([item_rows, sentinel_rows]), ["listing"], order)
    numbered_rows = checkpoint(groups.running("number", "sum", "int(side = 0)").rows())

    start_offset, end_offset = (
        f"max(if(side = {side}, number, NULL))" for side in (-1, 1)
    )
    spans = summarize(
        numbered_rows.filter("side != 0"),
        ["request_id", "listing"],
        first_number=f"{start_offset} + 1",
        last_number=f"least({end_offset}, {start_offset} + max(wanted))",
    )
    numbered_items = numbered_rows.filter("side = 0").select(
        "listing", "number", "page_num", "item"
    )
    return range_join_spans(spans, numbered_items, ["listing"]).selectExpr(
        "request_id", "int(number - first_number + 1) AS seq", "page_num", "item.*"
    )


def list_performers(
    requests: DataFrame, captures: DataFrame, site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    """Return the complete performer cards for each `performers` request."""
    plans = performer_listing_plans(requests, site)
    cards = extract.extract_performers(
        _prefilter_requested_pages(captures, plans), site
    )
    return paginate_listing(
        plans, cards.select("page_url", "pos", *extract.PERFORMER_FIELDS)
    )


def list_videos(
    requests: DataFrame,
    captures: DataFrame,
    site: SiteProfile = DEFAULT_SITE,
    full_data: bool = False,
) -> DataFrame:
    """Return results for the `videos` requests whose `full_data` column matches the argument.

    Results are the complete cards or, with `full_data`, the detail record for each of those cards.
    """
    plans = video_listing_plans(
        requests.filter(f"coalesce(full_data, false) = {full_data}"), site
    )
    cards = extract.extract_video_cards(
        _prefilter_requested_pages(captures, plans), site
    )
    if not full_data:
        return paginate_listing(
            plans, cards.select("page_url", "pos", *extract.VIDEO_CARD_FIELDS)
        )
    paginated = paginate_listing(plans, cards.select("page_url", "pos", "url"))
    return enrich_video_cards(
        paginated.select("request_id", "seq", "url"), captures, site
    )


def extract_album_contents(
    captures: DataFrame, site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    """Return `(preview_url, album_url, preview_pos, photo_url)` for every preview with a photo."""
    previews = extract.extract_album_previews(captures, site).withColumnRenamed(
        "pos", "preview_pos"
    )
    photos = extract.extract_photo_urls(captures, site)
    return salted_join(stage(previews), photos, ["preview_url"])


def follow_albums(albums: DataFrame, contents: DataFrame) -> DataFrame:
    """Join `albums` to their photos from `extract_album_contents` on `album_url`."""
    return salted_join(albums, contents, ["album_url"], fan_out=PHOTOS_PER_ALBUM)


def list_album_photos(
    requests: DataFrame, captures: DataFrame, site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    """Return the photos for each `photos` request by following album and preview links."""
    plans = album_listing_plans(requests, site)
    albums = extract.extract_albums(_prefilter_requested_pages(captures, plans), site)
    albums = stage(albums.select("page_url", "pos", "album_url"))
    album_photos = follow_albums(albums, extract_album_contents(captures, site))
    paginated = paginate_listing(
        plans, album_photos, position="struct(pos, preview_pos)"
    )
    return paginated.select(
        "request_id", "seq", "album_url", "preview_url", "photo_url"
    )


def listing_gaps(captures: DataFrame, site: SiteProfile = DEFAULT_SITE) -> DataFrame:
    """Return the ranges of missing page numbers below each listing's highest captured page."""
    captured_pages = (
        captures.filter(
            f"html IS NOT NULL AND {urls.has_kind('url', site, *urls.LISTING_KINDS)}"
        )
        .selectExpr(
            f"{urls.strip_page_param('url')} AS listing",
            f"{urls.page_number('url')} AS page",
        )
        .filter("page IS NOT NULL")
        .distinct()
    )
    ordered_pages = OrderedGroups.of(captured_pages, ["listing"], ["page"])
    with_previous = ordered_pages.running(
        "previous", "max", "page", inclusive=False
    ).rows()
    return with_previous.selectExpr(
        "listing",
        "coalesce(previous, 0) + 1 AS first_missing",
        "page - 1 AS last_missing",
        "page - 1 - coalesce(previous, 0) AS missing_pages",
    ).filter("missing_pages > 0")


def _prefilter_requested_pages(captures: DataFrame, plans: DataFrame) -> DataFrame:
    return prefilter_by_keys(captures, urls.page_prefix("url"), plans, "listing")
