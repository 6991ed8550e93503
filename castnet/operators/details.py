"""Extract partial or full detail records from video pages and look them up by URL.

A record combines three sources: the page's head, its JSON-LD block and its player. Extracting the
full record still takes only one scan and one shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from castnet.functions import markup, numbers, payloads, times, urls
from castnet.functions.elements import (
    TEXT,
    Selection,
    select_all,
    first,
    select_elements,
)
from castnet.functions.literals import alias_columns, evaluate_once
from castnet.functions.text import trim_whitespace
from castnet.operators.clean import all_not_null_expr
from castnet.operators.extract import parse_pages
from castnet.operators.pages import (
    CaptureSelector,
    filter_successful_fetches,
    latest_captures,
)
from castnet.operators.reduce import CAPTURE_ORDER, latest
from castnet.operators.requests import build_video_detail_urls
from castnet.operators.skew import prefilter_by_keys, salted_join
from castnet.site import DEFAULT_SITE, Selectors, SiteProfile
from castnet.sources.scratch import stage

HEAD_FIELDS = ("title", "url", "img_url")
STRUCTURED_FIELDS = ("author", "duration", "upload_date", "accurate_views")
ENGAGEMENT_FIELDS = {
    "views_text": "_player.views.text",
    "loaded": "_player.age.text",
    "likes": "_player.likes.text",
    "accurate_likes": numbers.padded_integer("_player.likes.exact"),
}
LABEL_FIELDS = {
    "production": "_player.production.label.text",
    "performers": f"transform(_player.members, member -> {trim_whitespace('member.text')})",
    "categories": "_player.categories.labels.text",
    "tags": "_player.tags.labels.text",
}
DETAIL_FIELDS = (*HEAD_FIELDS, *STRUCTURED_FIELDS, *ENGAGEMENT_FIELDS, *LABEL_FIELDS)

# Part of the record schema, but not available on the video detail page.
PLACEHOLDER_FIELDS = {
    "rating": "int(NULL)",
    "favorite": "string(NULL)",
    "embed_url": "string(NULL)",
}

_JSON_LD_SCHEMA = (
    "author variant, duration string, uploadDate variant, interactionStatistic string"
)


def extract_page_head(
    captures: DataFrame, choose: CaptureSelector = latest_captures
) -> DataFrame:
    """Extract the title, canonical link (`url`) and preload link (`img_url`) from any page kind."""
    return _with_head(
        parse_pages(
            filter_successful_fetches(captures), choose, _head=_extract_raw_head()
        )
    )


def extract_structured_data(
    captures: DataFrame,
    site: SiteProfile = DEFAULT_SITE,
    choose: CaptureSelector = latest_captures,
) -> DataFrame:
    """Extract author, duration, upload date and exact views from a video's first JSON-LD block."""
    pages = filter_successful_fetches(captures, site, "video")
    return _with_structured_data(
        parse_pages(pages, choose, _json=_extract_raw_json_ld())
    )


def extract_engagement(
    captures: DataFrame,
    site: SiteProfile = DEFAULT_SITE,
    choose: CaptureSelector = latest_captures,
) -> DataFrame:
    """Extract the view, age and like counters from each video page's player."""
    player = _extract_raw_player(
        site.selectors, _build_counter_selectors(site.selectors)
    )
    pages = parse_pages(
        filter_successful_fetches(captures, site, "video"), choose, _player=player
    )
    return pages.selectExpr("* EXCEPT (_player)", *alias_columns(ENGAGEMENT_FIELDS))


def extract_video_labels(
    captures: DataFrame,
    site: SiteProfile = DEFAULT_SITE,
    choose: CaptureSelector = latest_captures,
) -> DataFrame:
    """Extract the production label, cast, categories and tags from each video page's player."""
    player = _extract_raw_player(site.selectors, _build_label_selectors(site.selectors))
    pages = parse_pages(
        filter_successful_fetches(captures, site, "video"), choose, _player=player
    )
    return pages.selectExpr("* EXCEPT (_player)", *alias_columns(LABEL_FIELDS))


def extract_video_details(
    captures: DataFrame,
    site: SiteProfile = DEFAULT_SITE,
    choose: CaptureSelector = latest_captures,
) -> DataFrame:
    """Extract each video page's full record; `status` is `incomplete` if a detail field is null."""
    return _extract_detail_records(
        filter_successful_fetches(captures, site, "video"), site, choose
    )


def extract_linked_video_details(
    captures: DataFrame, site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    """Extract `page_url`, `status` and details for pages whose URL is a video link, on any host."""
    video_captures = captures.filter(urls.link_predicates("url", site)["is_video"])
    records = _extract_detail_records(
        filter_successful_fetches(video_captures), site, latest_captures
    )
    return records.select("page_url", "status", *DETAIL_FIELDS)


def deduplicate_by_canonical_url(details: DataFrame, *columns: str) -> DataFrame:
    """Return the latest complete record for each canonical URL, which several pages may share."""
    complete = details.filter("status = 'ok'").select("url", *CAPTURE_ORDER, *columns)
    return latest(complete, ["url"], CAPTURE_ORDER)


def join_details(df: DataFrame, details: DataFrame) -> DataFrame:
    """Left join the detail records on `page_url`; unmatched rows get `status` `not_captured`."""
    joined = salted_join(df, details, ["page_url"], "left")
    return joined.withColumn("status", expr("coalesce(status, 'not_captured')"))


def lookup_videos(
    lookups: DataFrame, captures: DataFrame, site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    """Look up detail records by `url` or `viewkey`; `status` is `invalid` if neither is given."""
    requested = build_video_detail_urls(lookups, site).drop("url", "viewkey")
    results = join_details(
        requested, _extract_requested_details(requested, captures, site)
    )
    return results.withColumn("status", expr("if(page_url IS NULL, 'invalid', status)"))


def enrich_video_cards(
    cards: DataFrame, captures: DataFrame, site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    """Replace each card's fields with the detail record of its linked page (`page_url`)."""
    keyed_cards = cards.withColumn("page_url", expr("url"))
    keyed_cards = stage(keyed_cards.drop(*DETAIL_FIELDS, *PLACEHOLDER_FIELDS))
    return join_details(
        keyed_cards, _extract_requested_details(keyed_cards, captures, site)
    )


def _extract_requested_details(
    requested: DataFrame, captures: DataFrame, site: SiteProfile
) -> DataFrame:
    return extract_linked_video_details(
        prefilter_by_keys(captures, "url", requested, "page_url"), site
    )


def _extract_detail_records(
    pages: DataFrame, site: SiteProfile, choose: CaptureSelector
) -> DataFrame:
    css = site.selectors
    pages = parse_pages(
        pages,
        choose,
        _head=_extract_raw_head(),
        _json=_extract_raw_json_ld(),
        _player=_extract_raw_player(
            css, {**_build_counter_selectors(css), **_build_label_selectors(css)}
        ),
    )
    records = _with_structured_data(_with_head(pages)).selectExpr(
        "* EXCEPT (_player)",
        *alias_columns({**ENGAGEMENT_FIELDS, **LABEL_FIELDS, **PLACEHOLDER_FIELDS}),
    )
    status_expr = f"if({all_not_null_expr(DETAIL_FIELDS)}, 'ok', 'incomplete')"
    return records.selectExpr("*", f"{status_expr} AS status")


def _extract_raw_head() -> Column:
    field_exprs = alias_columns(
        {
            "title": markup.title_element("head"),
            "canonical": markup.link_target("head", "canonical"),
            "preload": markup.link_target("head", "preload"),
        }
    )
    return expr(
        f"transform(array({markup.head_markup('html')}), head -> struct({', '.join(field_exprs)}))[0]"
    )


def _with_head(pages: DataFrame) -> DataFrame:
    raw_values = f"array({markup.raw_element_text('_head.title')}, _head.canonical, _head.preload)"
    decoded = f"transform({raw_values}, written -> {markup.decode_entities('written')})"
    decoded_pages = pages.selectExpr(
        "* EXCEPT (_head)", f"{evaluate_once(decoded)} AS _head"
    )
    field_exprs = (
        f"_head[{index}] AS {name}" for index, name in enumerate(HEAD_FIELDS)
    )
    return decoded_pages.selectExpr("* EXCEPT (_head)", *field_exprs)


def _extract_raw_json_ld() -> Column:
    return expr(markup.script_body("html", "application/ld+json"))


def _with_structured_data(pages: DataFrame) -> DataFrame:
    json_values = payloads.parse_json_values(
        "_json", _JSON_LD_SCHEMA, single_quotes=True
    )
    parsed = pages.withColumn("_json", expr(json_values)).selectExpr(
        "* EXCEPT (_json)",
        f"{evaluate_once(payloads.extract_single_object('_json'))} AS _data",
    )
    raw_views_expr = (
        "get_json_object(_data.interactionStatistic, '$[0].userInteractionCount')"
    )
    views_expr = numbers.parse_integer(f"replace({raw_views_expr}, ',', '')")
    return parsed.selectExpr(
        "*", f"{times.parse_iso_duration('_data.duration')} AS _seconds"
    ).selectExpr(
        "* EXCEPT (_data, _seconds)",
        f"{payloads.json_string('_data.author')} AS author",
        f"{times.format_duration('_seconds')} AS duration",
        f"{times.extract_first_date(payloads.json_string('_data.uploadDate'))} AS upload_date",
        f"{views_expr} AS accurate_views",
    )


def _extract_raw_player(css: Selectors, fields: dict[str, Selection]) -> Column:
    return select_elements("html", first(css.player, **fields))


def _build_counter_selectors(css: Selectors) -> dict[str, Selection]:
    return {
        "views": first(css.views, text=TEXT),
        "age": first(css.age, text=TEXT),
        "likes": first(css.likes, text=TEXT, exact=css.likes_attribute),
    }


def _build_label_selectors(css: Selectors) -> dict[str, Selection]:
    return {
        "production": first(css.production, label=first(css.label, text=TEXT)),
        "members": select_all(css.cast_member, text=TEXT),
        "categories": first(css.categories, labels=select_all(css.label, text=TEXT)),
        "tags": first(css.tags, labels=select_all(css.label, text=TEXT)),
    }
