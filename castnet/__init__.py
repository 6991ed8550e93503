"""Spark jobs that turn captured pages of a media catalogue into tables and a performer network."""

from castnet.session import build_session
from castnet.site import DEFAULT_SITE, Selectors, SiteProfile

__all__ = ["DEFAULT_SITE", "Selectors", "SiteProfile", "build_session"]
