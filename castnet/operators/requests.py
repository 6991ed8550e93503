"""URL generation for requests and lookups. URLs are joined to captures instead of being fetched.

Each listing request becomes a plan with a `listing` (the URL prefix before the page number), a
`first_page`, a `last_page` (null if open-ended) and a row limit `wanted` (null if unlimited).
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from castnet.functions import urls
from castnet.functions.literals import alias_columns, case_when, quote, quote_all
from castnet.functions.text import trim_whitespace
from castnet.operators.ordered import explode_range
from castnet.site import DEFAULT_SITE, SiteProfile

KEYWORDS_EXPR = "coalesce(array_compact(keywords), array())"
QUANTITY_EXPR = "greatest(quantity, 1)"


def sort_option_expr(options: Mapping[str, str], sort_by: str = "sort_by") -> str:
    """Build SQL for the value of the first `options` key found in `sort_by`, or null if none."""
    return case_when(
        {
            f"contains(lower({sort_by}), {quote(word)})": quote(v)
            for word, v in options.items()
        }
    )


def production_facet_expr(site: SiteProfile) -> str:
    """Build SQL for a request's production facet, taken from its last facet keyword."""
    facet = case_when(
        {f"word = {quote(word)}": quote(v) for word, v in site.facets.items()}
    )
    return f"try_element_at(array_compact(transform({KEYWORDS_EXPR}, word -> string({facet}))), -1)"


def search_text_expr(site: SiteProfile) -> str:
    """Build SQL that joins a request's non-facet keywords into a search string."""
    terms = f"filter({KEYWORDS_EXPR}, word -> NOT {_isin_expr('word', site.facets)})"
    return trim_whitespace(f"array_join({terms}, ' ')")


def performer_listing_plans(
    requests: DataFrame, site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    """Build listing plans for `performers` requests, including their `sort_code`."""
    sort_code = sort_option_expr(site.performer_sorts)
    url_prefix = _listing(quote(site.base_url + site.performers_path), o=sort_code)
    return _build_listing_plans(requests, "performers", url_prefix, sort_code=sort_code)


def video_listing_plans(
    requests: DataFrame, site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    """Build listing plans for `videos` requests, including their `facet` and `sort_code`.

    A request with any keyword, even just a facet, is a search and uses the search sort options.
    """
    is_search = f"size({KEYWORDS_EXPR}) > 0"
    search_url, browse_url = (
        quote(site.base_url + p) for p in (site.search_path, site.videos_path)
    )
    sort_code = f"if({is_search}, {sort_option_expr(site.search_sorts)}, {sort_option_expr(site.browse_sorts)})"
    url_prefix = _listing(
        f"if({is_search}, {search_url}, {browse_url})",
        search=f"if({is_search}, {urls.form_encode(search_text_expr(site))}, NULL)",
        p=production_facet_expr(site),
        o=sort_code,
    )
    return _build_listing_plans(
        requests,
        "videos",
        url_prefix,
        facet=production_facet_expr(site),
        sort_code=sort_code,
    )


def album_listing_plans(
    requests: DataFrame, site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    """Build listing plans for `photos` requests.

    Category keywords go in the URL path and the remaining keywords become the search query.
    """
    is_category = _isin_expr("word", site.album_categories)
    categories = f"array_join(filter({KEYWORDS_EXPR}, word -> {is_category}), '-')"
    terms = f"transform(filter({KEYWORDS_EXPR}, word -> NOT {is_category}), term -> term || ' ')"
    url_prefix = _listing(
        f"{quote(site.base_url + site.albums_path)} || {categories}",
        search=urls.form_encode(f"array_join({terms}, '')"),
    )
    return _build_listing_plans(requests, "photos", url_prefix)


def explode_page_urls(plans: DataFrame) -> DataFrame:
    """Explode plans into a `page_num` and `url` per page. Open-ended plans yield only the first."""
    last_page = "coalesce(last_page, first_page)"
    pages = explode_range(plans, "first_page", last_page, "_page", rebalance=True)
    return pages.selectExpr(
        "request_id",
        "int(_page) AS page_num",
        "* EXCEPT (request_id, listing, first_page, last_page, wanted, _page)",
        "listing || _page AS url",
    )


def performer_listing_urls(
    requests: DataFrame, site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    """Build the page URLs for each performer listing request."""
    return explode_page_urls(performer_listing_plans(requests, site))


def video_listing_urls(
    requests: DataFrame, site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    """Build the browse or search URLs for each video request."""
    return explode_page_urls(video_listing_plans(requests, site))


def album_listing_urls(
    requests: DataFrame, site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    """Build the album listing URLs for each photo request."""
    return explode_page_urls(album_listing_plans(requests, site))


def build_performer_video_urls(
    lookups: DataFrame, site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    """Add a `list_url` to valid lookups and an `error` (`bad_name` or `bad_type`) to invalid ones.

    `profile_type` is lowercased and defaults to the site's first profile type when null.
    """
    profile_type = (
        f"coalesce(lower(profile_type), {quote(next(iter(site.profile_paths)))})"
    )
    normalized = lookups.selectExpr(
        "* EXCEPT (profile_type)", f"{profile_type} AS profile_type"
    )
    profile_paths = site.profile_paths.items()
    base_url = case_when(
        {
            f"profile_type = {quote(t)}": quote(site.base_url + p)
            for t, p in profile_paths
        }
    )
    error = case_when(
        {"coalesce(slug, '') = ''": "'bad_name'", f"{base_url} IS NULL": "'bad_type'"}
    )
    list_url = f"{base_url} || nullif(slug, '') || {quote(site.video_list_path)}"
    return normalized.selectExpr("*", f"{list_url} AS list_url", f"{error} AS error")


def build_video_detail_urls(
    lookups: DataFrame, site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    """Add `page_url`, using `url` if it is a video link and otherwise building it from `viewkey`."""
    viewkey_url = f"{quote(site.base_url + site.video_marker)} || nullif(viewkey, '')"
    page_url = (
        f"if({urls.link_predicates('url', site)['is_video']}, url, {viewkey_url})"
    )
    return lookups.selectExpr("*", f"{page_url} AS page_url")


def _build_listing_plans(
    requests: DataFrame, kind: str, url_prefix: str, **extra_columns: str
) -> DataFrame:
    return requests.filter(f"kind = {quote(kind)}").selectExpr(
        "request_id",
        *alias_columns(extra_columns),
        f"{url_prefix} AS listing",
        "greatest(page, 1) AS first_page",
        "last_page",
        f"if(infinity, NULL, {QUANTITY_EXPR}) AS wanted",
    )


def _listing(base_url: str, **query_params: str) -> str:
    """Build SQL for a listing URL prefix ending in `page=`, omitting null query parameters."""
    param_exprs = ", ".join(
        f"'{name}=' || {value}" for name, value in query_params.items()
    )
    return f"{base_url} || '?' || concat_ws('&', {param_exprs}, 'page=')"


def _isin_expr(value: str, options) -> str:
    return f"({value} IN ({quote_all(options)}))" if options else "false"
