"""Configuration for a catalogue site: URLs, HTML selectors and keyword mappings."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field


def _dict_field(**entries):
    return field(default_factory=entries.copy)


@dataclass(frozen=True)
class Selectors:
    """Where the fields sit in the markup: `tag.class#id` selectors and attribute names."""

    performer_container: str = "div.section#performers"
    performer_card: str = "li"
    rank: str = "span.rank"
    video_count: str = "span.video-count"
    view_count: str = "span.view-count"
    badges: str = "span.badges"
    verified_icon: str = "i.verified"
    trophy_icon: str = "i.trophy"
    photo_attribute: str = "data-thumb"

    video_container: str = "div.section"
    video_card: str = "li.card.video-card"
    duration: str = "var.duration"
    rating: str = "div.value"
    thumb_attribute: str = "data-thumb"

    player: str = "div.player"
    views: str = "span.count"
    age: str = "span.age"
    likes: str = "span.likes"
    likes_attribute: str = "data-count"
    cast_member: str = "a.cast"
    production: str = "div.production"
    categories: str = "div.categories"
    tags: str = "div.tags"
    label: str = "a.item"

    album_block: str = "div.album-block"


@dataclass(frozen=True)
class SiteProfile:
    """Site-specific settings, passed to jobs as `site` so that a new site needs no code changes."""

    base_url: str = "https://catalog.example"
    performers_path: str = "/performers"
    videos_path: str = "/video"
    search_path: str = "/video/search"
    albums_path: str = "/albums/"
    video_list_path: str = "/videos"

    # URL path for each profile type. The first is the default for lookups without a type.
    profile_paths: Mapping[str, str] = _dict_field(star="/star/", model="/model/")

    # Substrings used to classify links.
    video_marker: str = "/watch.php?key="
    video_link_prefix: str = "/watch."
    album_marker: str = "/album/"
    preview_marker: str = "/photo/"
    photo_marker: str = "cdn.example/pics/albums/"
    profile_photo_marker: str = ".cdn.example/"
    video_thumb_marker: str = ".cdn.example/videos/"
    image_extension: str = ".jpg"

    # Titles of the error and fallback pages served instead of the requested page.
    end_title: str = "Page Not Found"
    missing_profile_title: str = "Top Performers"
    blocked_title: str = "Too Many Requests"

    # Sort keywords mapped to the site's sort codes, in match priority order.
    performer_sorts: Mapping[str, str] = _dict_field(
        view="mv", trend="t", subs="ms", alpha="a", videos="nv", random="r"
    )
    browse_sorts: Mapping[str, str] = _dict_field(
        view="mv", rate="tr", hot="ht", long="lg", new="cm"
    )
    search_sorts: Mapping[str, str] = _dict_field(
        recent="mr", view="mv", rate="tr", long="lg"
    )

    # Keywords treated as production facet or album category filters rather than search terms.
    facets: Mapping[str, str] = _dict_field(
        professional="professional",
        pro="professional",
        homemade="homemade",
        home="homemade",
    )
    album_categories: Sequence[str] = ("nature", "city", "sport", "music", "misc")

    # Suffixes of abbreviated counts and their multipliers.
    count_suffixes: Mapping[str, int] = _dict_field(M=10**6, B=10**9)

    selectors: Selectors = Selectors()

    @classmethod
    def from_json(cls, text: str) -> "SiteProfile":
        """Build a profile from a JSON object of overrides to the default settings."""
        settings = json.loads(text)
        return cls(
            **{**settings, "selectors": Selectors(**settings.get("selectors", {}))}
        )


DEFAULT_SITE = SiteProfile()
