"""Extract links, cards and photos from captured pages.

Every extractor scans the pages once, extracts raw values, selects captures with `choose`, and only
then decodes and validates. Results keep all page columns except `html`, with the page's URL as
`page_url`. `pos` is a candidate's zero-based index in document order, assigned before filtering.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from castnet.functions import markup, numbers, urls
from castnet.functions.elements import (
    TEXT,
    TRAILING_TEXT,
    select_all,
    first,
    select_elements,
)
from castnet.functions.literals import alias_columns, quote
from castnet.functions.text import trim_whitespace
from castnet.operators.clean import filter_complete
from castnet.operators.pages import (
    CaptureSelector,
    all_rows,
    filter_successful_fetches,
    latest_captures,
)
from castnet.site import DEFAULT_SITE, SiteProfile

PERFORMER_FIELDS = (
    "slug",
    "site_rank",
    "profile_type",
    "video_count",
    "view_count",
    "verified",
    "trophy",
    "url",
    "photo",
)
VIDEO_CARD_FIELDS = ("url", "title", "rating", "duration", "img_url")

# Fields checked for completeness. Slug, type and title are present whenever the URL is.
PERFORMER_REQUIRED = ("photo", "site_rank", "url", "video_count", "view_count")
VIDEO_CARD_REQUIRED = ("duration", "img_url", "rating", "url")


def parse_pages(
    pages: DataFrame, choose: CaptureSelector, **raw_values: Column
) -> DataFrame:
    """Replace `html` with the extracted columns, then select captures with `choose`."""
    return choose(pages.withColumns(raw_values).drop("html"))


def extract_blocks(
    pages: DataFrame,
    container_selector: str | None,
    item_selector: str,
    choose: CaptureSelector = all_rows,
) -> DataFrame:
    """Extract each item's text and first link from the first container, if given, or the page."""
    items = select_all(item_selector, text=TEXT, links=select_all("a", href="href"))
    if container_selector:
        blocks = select_elements("html", first(container_selector, items=items))[
            "items"
        ]
    else:
        blocks = select_elements("html", items)
    return _explode_elements(
        parse_pages(filter_successful_fetches(pages), choose, _elements=blocks),
        block_text=trim_whitespace("element.text"),
        href=_first_valid_expr("element.links", "candidate.href"),
    )


def extract_anchor_hrefs() -> Column:
    """Return an array column of a page's raw anchor hrefs; see `explode_links`."""
    return expr(markup.attribute_values("html", "a", "href"))


def explode_links(pages: DataFrame) -> DataFrame:
    """Explode `hrefs` from `extract_anchor_hrefs` into rows of `pos` and decoded `href`."""
    decoded = f"transform(hrefs, written -> {markup.decode_entities('written')})"
    return pages.selectExpr("* EXCEPT (hrefs)", f"posexplode({decoded}) AS (pos, href)")


def extract_links(
    pages: DataFrame,
    pattern: str | None = None,
    choose: CaptureSelector = latest_captures,
) -> DataFrame:
    """Extract all anchors, including duplicates, optionally filtering hrefs by regex `pattern`."""
    links = explode_links(
        parse_pages(
            filter_successful_fetches(pages), choose, hrefs=extract_anchor_hrefs()
        )
    )
    return links.filter(f"href RLIKE {quote(pattern)}") if pattern else links


def performer_cards(
    captures: DataFrame,
    site: SiteProfile = DEFAULT_SITE,
    choose: CaptureSelector = latest_captures,
) -> DataFrame:
    """Extract all cards from performer listings; fields with no valid candidate are null."""
    css = site.selectors
    card_selection = select_all(
        css.performer_card,
        ranks=select_all(css.rank, text=TEXT),
        links=select_all("a", href="href"),
        images=select_all("img", src="src", thumb=css.photo_attribute),
        video_counts=select_all(css.video_count, text=TEXT),
        view_counts=select_all(css.view_count, text=TEXT),
        badges=select_all(
            css.badges,
            verified=first(css.verified_icon, text=TEXT),
            trophy=first(css.trophy_icon, text=TEXT),
        ),
    )
    elements = select_elements(
        "html", first(css.performer_container, cards=card_selection)
    )["cards"]
    pages = parse_pages(
        filter_successful_fetches(captures, site, "performer_listing"),
        choose,
        _elements=elements,
    )
    text_expr = "candidate.text"
    is_profile = urls.link_predicates("candidate.href", site)["is_profile"]
    cards = _explode_elements(
        pages,
        _href=_first_valid_expr("element.links", "candidate.href", is_profile),
        site_rank=_first_valid_expr(
            "reverse(element.ranks)", numbers.padded_integer(text_expr, "int")
        ),
        video_count=_first_valid_expr(
            "element.video_counts", numbers.leading_integer(text_expr, "int")
        ),
        view_count=_first_valid_expr(
            "element.view_counts",
            numbers.parse_abbreviated_count(text_expr, site.count_suffixes),
        ),
        verified="exists(element.badges, badge -> badge.verified IS NOT NULL)",
        trophy="exists(element.badges, badge -> badge.trophy IS NOT NULL)",
        photo=_first_thumbnail_expr("is_profile_photo", site),
    )
    return cards.selectExpr(
        "* EXCEPT (_href)",
        f"{urls.profile_slug('_href', site)} AS slug",
        f"{urls.profile_type('_href', site)} AS profile_type",
        f"{urls.absolute_url('_href', site)} AS url",
    )


def video_cards(
    captures: DataFrame,
    site: SiteProfile = DEFAULT_SITE,
    choose: CaptureSelector = latest_captures,
) -> DataFrame:
    """Extract all cards from video listings; fields with no valid candidate are null."""
    css = site.selectors
    card_selection = select_all(
        css.video_card,
        links=select_all("a", href="href", title="title"),
        images=select_all("img", src="src", thumb=css.thumb_attribute),
        duration=first(css.duration, text=TRAILING_TEXT),
        ratings=select_all(css.rating, text=TEXT),
    )
    elements = select_elements(
        "html", first(css.video_container, cards=card_selection)
    )["cards"]
    pages = parse_pages(
        filter_successful_fetches(captures, site, "video_listing"),
        choose,
        _elements=elements,
    )
    is_video = urls.link_predicates("candidate.href", site)["is_video"]
    is_titled_video = f"{is_video} AND candidate.title IS NOT NULL"
    return _explode_elements(
        pages,
        url=_first_valid_expr(
            "element.links", urls.absolute_url("candidate.href", site), is_titled_video
        ),
        title=_first_valid_expr("element.links", "candidate.title", is_titled_video),
        rating=_first_valid_expr("element.ratings", numbers.percent("candidate.text")),
        duration="element.duration.text",
        img_url=_first_thumbnail_expr("is_video_thumb", site),
    )


def extract_performers(
    captures: DataFrame,
    site: SiteProfile = DEFAULT_SITE,
    choose: CaptureSelector = latest_captures,
) -> DataFrame:
    """Extract the cards with all required fields from performer listings."""
    return filter_complete(performer_cards(captures, site, choose), PERFORMER_REQUIRED)


def extract_video_cards(
    captures: DataFrame,
    site: SiteProfile = DEFAULT_SITE,
    choose: CaptureSelector = latest_captures,
) -> DataFrame:
    """Extract the cards with all required fields from video listings and search results."""
    return filter_complete(video_cards(captures, site, choose), VIDEO_CARD_REQUIRED)


def extract_albums(
    captures: DataFrame,
    site: SiteProfile = DEFAULT_SITE,
    choose: CaptureSelector = latest_captures,
) -> DataFrame:
    """Extract the first album link as `album_url` from each album listing block that has one."""
    elements = select_elements(
        "html",
        select_all(site.selectors.album_block, links=select_all("a", href="href")),
    )
    pages = parse_pages(
        filter_successful_fetches(captures, site, "album_listing"),
        choose,
        _elements=elements,
    )
    is_album = urls.link_predicates("candidate.href", site)["is_album"]
    album_url = _first_valid_expr(
        "element.links", urls.absolute_url("candidate.href", site), is_album
    )
    return _explode_elements(pages, album_url=album_url).filter("album_url IS NOT NULL")


def extract_album_previews(
    captures: DataFrame, site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    """Return `(album_url, pos, preview_url)` for every preview link in each album."""
    links = extract_links(captures.filter(urls.has_kind("url", site, "album")))
    return links.filter(urls.link_predicates("href", site)["is_preview"]).selectExpr(
        "page_url AS album_url",
        "pos",
        f"{urls.absolute_url('href', site)} AS preview_url",
    )


def extract_photo_urls(
    captures: DataFrame, site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    """Return `(preview_url, photo_url)` for each preview page that has a full-size photo."""
    image_sources = expr(markup.attribute_values("html", "img", "src"))
    pages = parse_pages(
        filter_successful_fetches(captures, site, "preview"),
        latest_captures,
        sources=image_sources,
    )
    decoded = f"transform(sources, written -> {markup.decode_entities('written')})"
    photo_urls = f"filter({decoded}, source -> {urls.link_predicates('source', site)['is_photo']})"
    return pages.selectExpr(
        "page_url AS preview_url", f"explode(slice({photo_urls}, 1, 1)) AS photo_url"
    )


def _explode_elements(pages: DataFrame, **fields: str) -> DataFrame:
    """Explode `_elements` into one row per `element`, with its `pos` and the given fields.

    The fields are computed inside the generator to block predicate pushdown. Otherwise the
    optimiser would inline each expression into a downstream filter and evaluate it twice.
    """
    struct_expr = f"struct(pos AS pos, {', '.join(alias_columns(fields))})"
    generator_expr = f"inline(transform(_elements, (element, pos) -> {struct_expr}))"
    return pages.selectExpr("* EXCEPT (_elements)", generator_expr)


def _first_valid_expr(candidates: str, value: str, condition: str = "true") -> str:
    """Build SQL for the first non-null `value` of a `candidate` that satisfies `condition`."""
    values = f"transform({candidates}, candidate -> if({condition}, {value}, NULL))"
    return f"get(filter({values}, valid -> valid IS NOT NULL), 0)"


def _first_thumbnail_expr(predicate_name: str, site: SiteProfile) -> str:
    is_valid = f"candidate.src IS NOT NULL AND {urls.link_predicates('candidate.thumb', site)[predicate_name]}"
    return _first_valid_expr("element.images", "candidate.thumb", is_valid)
