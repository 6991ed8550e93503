"""Classify URLs and extract their components."""

import re

from castnet.functions.literals import case_when, quote
from castnet.site import SiteProfile

LISTING_KINDS = (
    "performer_listing",
    "performer_videos",
    "video_listing",
    "album_listing",
)

_PAGED = quote(r"(?s)^((.*)[?&]page=)([1-9][0-9]*)\z")


def absolute_url(href: str, site: SiteProfile) -> str:
    """Prepend the site's base URL unless the href already has an HTTP or HTTPS scheme."""
    has_scheme = f"startswith({href}, 'http://') OR startswith({href}, 'https://')"
    return f"if({has_scheme}, {href}, {quote(site.base_url)} || {href})"


def form_encode(text: str) -> str:
    """URL-encode a query value, correcting `*` and `~`, where Java differs from RFC 3986."""
    return f"replace(replace(url_encode({text}), '*', '%2A'), '%7E', '~')"


def link_predicates(href: str, site: SiteProfile) -> dict[str, str]:
    """Return a predicate for each link kind, keyed by name. An href can match more than one."""

    def contains(marker: str) -> str:
        return f"contains({href}, {quote(marker)})"

    def is_image(marker: str) -> str:
        return (
            f"({contains(marker)} AND endswith({href}, {quote(site.image_extension)}))"
        )

    return {
        "is_album": contains(site.album_marker),
        "is_preview": contains(site.preview_marker),
        "is_photo": is_image(site.photo_marker),
        "is_profile": f"({' OR '.join(map(contains, site.profile_paths.values()))})",
        "is_profile_photo": is_image(site.profile_photo_marker),
        "is_video": contains(site.video_marker),
        "is_video_thumb": is_image(site.video_thumb_marker),
    }


def profile_type(href: str, site: SiteProfile) -> str:
    """Return the profile type of a link, or null for non-profile links."""
    paths = site.profile_paths.items()
    return case_when(
        {f"contains({href}, {quote(path)})": quote(name) for name, path in paths}
    )


def profile_slug(href: str, site: SiteProfile) -> str:
    """Extract everything after the last slash of a profile link, or null for other links."""
    return f"if({link_predicates(href, site)['is_profile']}, substring_index({href}, '/', -1), NULL)"


def page_kind_predicates(url: str, site: SiteProfile) -> dict[str, str]:
    """Return predicates keyed by page kind. They match on prefixes to allow predicate pushdown."""

    def has_prefix(*paths: str) -> str:
        return f"({' OR '.join(f'startswith({url}, {quote(site.base_url + p)})' for p in paths)})"

    return {
        "performer_listing": has_prefix(site.performers_path + "?"),
        "performer_videos": is_video_list(url, site),
        "video_listing": has_prefix(site.videos_path + "?", site.search_path + "?"),
        "video": has_prefix(site.video_marker),
        "album_listing": has_prefix(site.albums_path),
        "album": has_prefix(site.album_marker),
        "preview": has_prefix(site.preview_marker),
    }


def page_kind(url: str, site: SiteProfile) -> str:
    """Classify a URL by page kind, defaulting to `other` if no catalogue page kind matches."""
    predicates = page_kind_predicates(url, site)
    return case_when(
        {predicate: quote(kind) for kind, predicate in predicates.items()}, "'other'"
    )


def has_kind(url: str, site: SiteProfile, *kinds: str) -> str:
    """Check whether a URL matches any of the given page kinds."""
    predicates = page_kind_predicates(url, site)
    return f"({' OR '.join(predicates[kind] for kind in kinds)})"


def is_video_list(url: str, site: SiteProfile, any_slug: bool = False) -> str:
    """Check whether a URL is a video list page. Set `any_slug` to allow slashes in the slug."""
    paths = site.profile_paths.values()
    prefix_predicates = (
        f"startswith({url}, {quote(site.base_url + path)})" for path in paths
    )
    pattern = _video_list_pattern(site, ".+" if any_slug else "[^/]+")
    return f"(({' OR '.join(prefix_predicates)}) AND {url} RLIKE {pattern})"


def video_list_owner(url: str, site: SiteProfile) -> dict[str, str]:
    """Extract `profile_type` and `slug` from the URL of a performer's video list page."""
    path, slug = (
        f"regexp_extract({url}, {_video_list_pattern(site)}, {n})" for n in (1, 2)
    )
    return {"profile_type": profile_type(path, site), "slug": slug}


def page_prefix(url: str) -> str:
    """Extract the URL prefix before the page number, which all pages of a listing share."""
    return f"regexp_extract({url}, {_PAGED}, 1)"


def strip_page_param(url: str) -> str:
    """Remove the trailing page parameter from a paginated URL."""
    return f"regexp_extract({url}, {_PAGED}, 2)"


def page_number(url: str) -> str:
    """Extract the trailing page number, or null unless it is a plain positive 32-bit integer."""
    return f"try_cast(nullif(regexp_extract({url}, {_PAGED}, 3), '') AS int)"


def _video_list_pattern(site: SiteProfile, slug_pattern: str = ".+") -> str:
    base = re.escape(site.base_url)
    suffix = re.escape(site.video_list_path)
    profile_pattern = "|".join(map(re.escape, site.profile_paths.values()))
    return quote(
        rf"(?s)^{base}({profile_pattern})({slug_pattern}){suffix}\?page=[1-9][0-9]*\z"
    )
