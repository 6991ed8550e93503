"""Sequential reference implementations of the page jobs. Methods are named after the jobs."""

import ast
import json
import re
from collections import Counter
from fractions import Fraction
from functools import cache
from itertools import takewhile
from urllib.parse import urlencode

from tests.naive.basics import (
    BASE_URL,
    WHITESPACE,
    slugify_cast,
    read_current_videos,
    first_non_null,
    group_by,
    parse_integer,
    latest_by_key,
    table,
    parse_upload_day,
)
from tests.naive.tree import Element, parse

PAGE_KIND_PATTERNS = {
    "performer_listing": r"/performers\?.*",
    "performer_videos": r"/(star|model)/([^/]+)/videos\?page=([1-9][0-9]*)",
    "video_listing": r"/video(/search)?\?.*",
    "video": r"/watch\.php\?key=.*",
    "album_listing": "/albums/.*",
    "album": "/album/.*",
    "preview": "/photo/.*",
}


def classify_url(url):
    matching = (
        k
        for k, path in PAGE_KIND_PATTERNS.items()
        if re.fullmatch(re.escape(BASE_URL) + path, url, re.S)
    )
    return next(matching, "other")


def to_absolute_url(href):
    return (
        href
        if href is None or href.startswith(("http://", "https://"))
        else BASE_URL + href
    )


def get_text(element):
    return element and element.text


def get_page_status(page):
    title = get_text(page.first("title")) or ""
    if "Page Not Found" in title:
        return "end"
    return "missing_profile" if title.startswith("Top Performers") else "ok"


def get_first_token(element):
    return re.split(f"[{WHITESPACE}]", element.text.strip(WHITESPACE))[0]


def parse_abbreviated_count(text):
    if re.fullmatch(r"[0-9]+(\.[0-9]+)?[MB]", text):
        text = str(int(Fraction(text[:-1]) * (10**6 if text[-1] == "M" else 10**9)))
    return parse_integer(text)


def find_thumbnail(card, url_substring):
    thumbnail_urls = (
        i.get("data-thumb") or "" for i in card.all("img") if i.get("src") is not None
    )
    return first_non_null(
        url for url in thumbnail_urls if url_substring in url and url.endswith(".jpg")
    )


def performer_cards(page):
    container = first_non_null(
        div for div in page.all("div", "section") if div.get("id") == "performers"
    )
    for pos, card in enumerate(container.all("li") if container else ()):
        href = first_non_null(
            h for h in card.hrefs() if "/star/" in h or "/model/" in h
        )
        badges = card.all("span", "badges")
        yield {
            "pos": pos,
            "slug": href and href.rpartition("/")[2],
            "site_rank": first_non_null(
                parse_integer(s.text, 32) for s in card.all("span", "rank")[::-1]
            ),
            "profile_type": "star" if "/star/" in (href or "") else "model",
            "video_count": first_non_null(
                parse_integer(get_first_token(s), 32)
                for s in card.all("span", "video-count")
            ),
            "view_count": first_non_null(
                parse_abbreviated_count(get_first_token(s))
                for s in card.all("span", "view-count")
            ),
            "verified": any(b.all("i", "verified") for b in badges),
            "trophy": any(b.all("i", "trophy") for b in badges),
            "url": to_absolute_url(href),
            "photo": find_thumbnail(card, ".cdn.example/"),
        }


def video_cards(page):
    container = page.first("div", "section")
    for pos, card in enumerate(
        container.all("li", "card", "video-card") if container else ()
    ):
        titled_links = (a for a in card.all("a") if a.get("title") is not None)
        link = first_non_null(
            a for a in titled_links if "/watch.php?key=" in (a.get("href") or "")
        )
        duration = card.first("var", "duration")
        trailing_text = duration and list(
            takewhile(lambda child: isinstance(child, str), duration.children[::-1])
        )
        rating_texts = (div.text for div in card.all("div", "value") if "%" in div.text)
        yield {
            "pos": pos,
            "url": link and to_absolute_url(link.get("href")),
            "title": link and link.get("title"),
            "rating": first_non_null(
                parse_integer(text.partition("%")[0], 32) for text in rating_texts
            ),
            "duration": duration and "".join(trailing_text[::-1]),
            "img_url": find_thumbnail(card, ".cdn.example/videos/"),
        }


def albums(page):
    for pos, block in enumerate(page.all("div", "album-block")):
        yield {
            "pos": pos,
            "album_url": to_absolute_url(
                first_non_null(h for h in block.hrefs() if "/album/" in h)
            ),
        }


def filter_complete(cards):
    return [card for card in cards if all(value is not None for value in card.values())]


def extract_head_fields(page):
    head = page.first("head") or Element("head")

    def get_link_href(rel):
        link = first_non_null(
            e for e in head.all("link") if rel in (e.get("rel") or "").split()
        )
        return link and link.get("href")

    title = get_text(head.first("title"))
    return {
        "title": title,
        "url": get_link_href("canonical"),
        "img_url": get_link_href("preload"),
    }


def parse_json_object(text):
    for parser in (json.loads, ast.literal_eval):
        try:
            value = parser(text.strip())
        except (ValueError, SyntaxError):
            continue
        return value if isinstance(value, dict) else {}
    return {}


def extract_structured_fields(page):
    script = first_non_null(
        s for s in page.all("script") if s.get("type") == "application/ld+json"
    )
    data = parse_json_object("".join(script.children)) if script else {}
    string_fields = {
        key: value for key, value in data.items() if isinstance(value, str)
    }
    duration = views = None
    if parts := re.fullmatch(
        r"PT(?=.)(\d+H)?(\d+M)?(\d+S)?", string_fields.get("duration", ""), re.A
    ):
        seconds = sum(
            int(p[:-1]) * unit for p, unit in zip(parts.groups(), (3600, 60, 1)) if p
        )
        duration = f"{seconds // 3600:02}:{seconds // 60 % 60:02}:{seconds % 60:02}"
    match data.get("interactionStatistic"):
        case [{"userInteractionCount": count}, *_]:
            views = parse_integer(str(count).replace(",", ""))
    return {
        "author": string_fields.get("author"),
        "duration": duration,
        "upload_date": parse_upload_day(string_fields.get("uploadDate")),
        "accurate_views": views,
    }


def extract_player_fields(page):
    player_div = page.first("div", "player")
    player = player_div or Element("div")
    likes = player.first("span", "likes")

    def get_item_texts(css_class):
        container = player.first("div", css_class)
        return container and [a.text for a in container.all("a", "item")]

    return {
        "views_text": get_text(player.first("span", "count")),
        "loaded": get_text(player.first("span", "age")),
        "likes": get_text(likes),
        "accurate_likes": likes and parse_integer(likes.get("data-count")),
        "production": first_non_null(get_item_texts("production") or ()),
        "performers": player_div
        and [a.text.strip(WHITESPACE) for a in player.all("a", "cast")],
        "categories": get_item_texts("categories"),
        "tags": get_item_texts("tags"),
    }


def extract_detail_record(page):
    fields = (
        extract_head_fields(page)
        | extract_structured_fields(page)
        | extract_player_fields(page)
    )
    return fields | {"status": "ok" if filter_complete([fields]) else "incomplete"}


EMPTY_DETAIL_RECORD = extract_detail_record(Element(""))


def build_listing_prefix(request):
    """Build the request's listing URL up to, but not including, the page number."""
    keywords = [word for word in request["keywords"] or () if word is not None]

    def get_sort_code(options):
        pairs = (option.split(":") for option in options.split())
        return first_non_null(
            code for word, code in pairs if word in (request["sort_by"] or "").lower()
        )

    if request["kind"] == "performers":
        path, query = "/performers", {
            "o": get_sort_code("view:mv trend:t subs:ms alpha:a videos:nv random:r")
        }
    elif request["kind"] == "photos":
        topics = [
            word
            for word in keywords
            if word in ("nature", "city", "sport", "music", "misc")
        ]
        path = "/albums/" + "-".join(topics)
        query = {
            "search": "".join(f"{word} " for word in keywords if word not in topics)
        }
    elif keywords:
        facets = {"pro": "professional", "home": "homemade"}
        facets |= {full_name: full_name for full_name in facets.values()}
        path = "/video/search"
        query = {
            "search": " ".join(word for word in keywords if word not in facets).strip(
                WHITESPACE
            ),
            "p": first_non_null(map(facets.get, keywords[::-1])),
            "o": get_sort_code("recent:mr view:mv rate:tr long:lg"),
        }
    else:
        path, query = "/video", {
            "o": get_sort_code("view:mv rate:tr hot:ht long:lg new:cm")
        }
    params = {name: value for name, value in query.items() if value is not None}
    return f"{BASE_URL}{path}?{urlencode(params | {'page': ''})}"


@cache
def crawl(data_dir):
    return ReferenceCrawl(data_dir)


class ReferenceCrawl:
    def __init__(self, data_dir):
        self.data_dir = data_dir
        self.fetches = [
            row
            | {"page_kind": classify_url(row["url"]), "page": parse(row["html"] or "")}
            for row in latest_by_key(table(data_dir, "captures"), "page_id").values()
        ]
        self.latest = self._latest(self.fetches)
        page_matches = (
            re.fullmatch("(.*page=)([1-9][0-9]*)", url, re.S) for url in self.latest
        )
        valid_matches = (
            match for match in page_matches if match and int(match[2]) < 2**31
        )
        self.listings = group_by(
            sorted(valid_matches, key=lambda m: int(m[2])), lambda m: m[1]
        )

    @staticmethod
    def _latest(fetches):
        return latest_by_key(
            (f for f in fetches if f["html"] is not None),
            "url",
            "fetched_at",
            "page_id",
        )

    def _rows(self, kind, extractor, every_fetch=False):
        return [
            {
                "page_id": f["page_id"],
                "page_url": f["url"],
                "fetched_at": f["fetched_at"],
            }
            | row
            for f in (self.fetches if every_fetch else self.latest.values())
            if kind in (None, f["page_kind"])
            for row in extractor(f["page"])
        ]

    def _page(self, url, kind):
        return (
            self.latest[url]["page"]
            if url in self.latest and classify_url(url) == kind
            else None
        )

    def _pages(self, listing_prefix):
        return [
            (int(m[2]), self.latest[m[0]])
            for m in self.listings.get(listing_prefix, ())
        ]

    def _record(self, url):
        page = self.latest.get(url, {}).get("page")
        fallback = EMPTY_DETAIL_RECORD | {
            "status": "not_captured" if url else "invalid"
        }
        return {"page_url": url} | (extract_detail_record(page) if page else fallback)

    def _answers(self, kind, extractor, full_data=None):
        for request in table(self.data_dir, "listing_requests"):
            if request["kind"] != kind or full_data not in (
                None,
                bool(request["full_data"]),
            ):
                continue
            last_page = 2**31 if request["last_page"] is None else request["last_page"]
            rows = (
                row | {"page_num": page_num}
                for page_num, fetch in self._pages(build_listing_prefix(request))
                if (request["page"] or 1) <= page_num <= last_page
                for row in filter_complete(extractor(fetch["page"]))
            )
            limit = 2**62 if request["infinity"] else max(request["quantity"] or 1, 1)
            for seq, row in zip(range(1, limit + 1), rows):
                yield row | {"request_id": request["request_id"], "seq": seq}

    def _video_list(self, slug, profile_type):
        """Return the usable pages and the page that stops pagination, if any."""
        pages = self._pages(f"{BASE_URL}/{profile_type}/{slug}/videos?page=")
        usable_pages = list(
            takewhile(lambda entry: get_page_status(entry[1]["page"]) == "ok", pages)
        )
        return usable_pages, first_non_null(pages[len(usable_pages) :])

    def _video_links(self, slug, profile_type):
        return [
            {"page_num": page_num, "pos": pos, "video_url": BASE_URL + href}
            for page_num, fetch in self._video_list(slug, profile_type)[0]
            for pos, href in enumerate(fetch["page"].hrefs())
            if href.startswith("/watch.")
        ]

    def _lookups(self):
        for lookup in table(self.data_dir, "performer_lookups"):
            profile_type = lookup["profile_type"]
            yield lookup["lookup_id"], lookup["slug"], (
                "star" if profile_type is None else profile_type.lower()
            )

    @staticmethod
    def _previews(page):
        hrefs = enumerate(page.hrefs() if page else ())
        return [
            {"pos": pos, "preview_url": to_absolute_url(h)}
            for pos, h in hrefs
            if "/photo/" in h
        ]

    @staticmethod
    def _photo(page):
        sources = (
            image.get("src") or "" for image in (page.all("img") if page else ())
        )
        return first_non_null(
            s for s in sources if "cdn.example/pics/albums/" in s and s[-4:] == ".jpg"
        )

    def _photo_chains(self, page):
        return filter_complete(
            {
                "album_pos": album["pos"],
                "album_url": album["album_url"],
                "preview_pos": preview["pos"],
                "preview_url": preview["preview_url"],
                "photo_url": self._photo(self._page(preview["preview_url"], "preview")),
            }
            for album in filter_complete(albums(page))
            for preview in self._previews(self._page(album["album_url"], "album"))
        )

    def classify_pages(self):
        for fetch in self.fetches:
            status = (
                "failed" if fetch["html"] is None else get_page_status(fetch["page"])
            )
            yield fetch | {
                "title": get_text(fetch["page"].first("title")),
                "status": status,
            }

    def extract_links(self):
        generic_pages = (
            p | {"page": parse(p["html"] or "")} for p in table(self.data_dir, "pages")
        )
        for origin, pages in (
            ("captures", self.latest.values()),
            ("pages", generic_pages),
        ):
            for page in pages:
                for pos, href in enumerate(page["page"].hrefs()):
                    yield {
                        "origin": origin,
                        "page_id": page["page_id"],
                        "pos": pos,
                        "href": href,
                    }

    def extract_blocks(self):
        for page in table(self.data_dir, "pages"):
            menu = parse(page["html"] or "").first("nav")
            for pos, item in enumerate(menu.all("li") if menu else ()):
                block = {
                    "block_text": item.text.strip(WHITESPACE),
                    "href": first_non_null(item.hrefs()),
                }
                yield block | {"page_id": page["page_id"], "pos": pos}

    def extract_performers(self):
        return filter_complete(self._rows("performer_listing", performer_cards))

    def extract_video_cards(self):
        return filter_complete(self._rows("video_listing", video_cards))

    def extract_albums(self):
        return filter_complete(self._rows("album_listing", albums))

    def extract_album_previews(self):
        return [
            r | {"album_url": r["page_url"]}
            for r in self._rows("album", self._previews)
        ]

    def extract_photo_urls(self):
        photos = self._rows("preview", lambda page: [{"photo_url": self._photo(page)}])
        return [
            row | {"preview_url": row["page_url"]} for row in filter_complete(photos)
        ]

    def extract_page_head(self):
        return self._rows(None, lambda page: [extract_head_fields(page)])

    def extract_video_details(self):
        null_fields = dict.fromkeys(("rating", "favorite", "embed_url"))
        return self._rows(
            "video", lambda page: [extract_detail_record(page) | null_fields]
        )

    extract_structured_data = extract_engagement = extract_video_labels = (
        extract_video_details
    )

    def enrich_video_cards(self):
        return [card | self._record(card["url"]) for card in self.extract_video_cards()]

    def card_reject_report(self):
        extractors = {
            "performer_listing": performer_cards,
            "video_listing": video_cards,
        }

        def get_group_key(card):
            missing_fields = {name for name, value in card.items() if value is None} - {
                "slug",
                "title",
            }
            return card["fetched_at"].date(), ",".join(sorted(missing_fields))

        for kind, extractor in extractors.items():
            for (day, missing_fields), cards in group_by(
                self._rows(kind, extractor, True), get_group_key
            ).items():
                counts = {
                    "cards": len(cards),
                    "page_count": len({c["page_id"] for c in cards}),
                }
                yield counts | {
                    "fetch_day": day,
                    "page_kind": kind,
                    "missing_fields": missing_fields,
                }

    def list_performers(self):
        return self._answers("performers", performer_cards)

    def list_videos(self):
        return self._answers("videos", video_cards, full_data=False)

    def list_videos_full(self):
        cards = self._answers("videos", video_cards, full_data=True)
        return [card | self._record(card["url"]) for card in cards]

    def album_photos(self):
        return self._answers("photos", self._photo_chains)

    def lookup_videos(self):
        for lookup in table(self.data_dir, "video_lookups"):
            viewkey_url = (
                f"{BASE_URL}/watch.php?key={lookup['viewkey']}"
                if lookup["viewkey"]
                else None
            )
            url = (
                lookup["url"]
                if "/watch.php?key=" in (lookup["url"] or "")
                else viewkey_url
            )
            yield lookup | self._record(url)

    def truncate_at_end_page(self):
        paths = (
            url.split("/")
            for url in self.latest
            if classify_url(url) == "performer_videos"
        )
        for slug, profile_type in {(path[4], path[3]) for path in paths}:
            usable_pages, stop_page = self._video_list(slug, profile_type)
            profile_fields = {
                "slug": slug,
                "profile_type": profile_type,
                "stop_page": stop_page and stop_page[0],
            }
            yield from (
                profile_fields | {"page_num": n, "page_id": fetch["page_id"]}
                for n, fetch in usable_pages
            )

    def performer_videos(self):
        for slug, profile_type in {
            lookup[1:] for lookup in self._lookups() if lookup[1]
        }:
            for link in self._video_links(slug, profile_type):
                yield link | {"slug": slug, "profile_type": profile_type}

    def performer_lookup_status(self):
        for lookup_id, slug, profile_type in self._lookups():
            row = {"lookup_id": lookup_id, "list_url": None, "usable_pages": 0}
            if not slug or profile_type not in ("star", "model"):
                yield row | {"status": "bad_type" if slug else "bad_name"}
                continue
            usable_pages, stop_page = self._video_list(slug, profile_type)
            fallback_status = "unfinished" if usable_pages else "not_captured"
            yield row | {
                "list_url": f"{BASE_URL}/{profile_type}/{slug}/videos",
                "status": (
                    get_page_status(stop_page[1]["page"])
                    if stop_page
                    else fallback_status
                ),
                "usable_pages": len(usable_pages),
            }

    def top_performer_videos(self):
        pages = self._pages(f"{BASE_URL}/performers?page=")
        cards = (
            card
            for _, fetch in pages
            for card in filter_complete(performer_cards(fetch["page"]))
        )
        null_links = [dict.fromkeys(("page_num", "pos", "video_url"))]
        for seq, card in zip(range(1, 12), cards):
            for link in (
                self._video_links(card["slug"], card["profile_type"]) or null_links
            ):
                yield card | link | {"seq": seq}

    def _canonical_videos(self):
        records = (
            record
            for record in self.extract_video_details()
            if record["status"] == "ok"
        )
        return latest_by_key(records, "url", "fetched_at", "page_id")

    def upsert_videos(self):
        merged = {
            url: video | {"updated_at": video["scraped_at"], "outcome": "kept"}
            for url, video in read_current_videos(self.data_dir).items()
        }
        for url, record in self._canonical_videos().items():
            if url not in merged or record["fetched_at"] > merged[url]["updated_at"]:
                outcome = "updated" if url in merged else "inserted"
                merged[url] = record | {
                    "updated_at": record["fetched_at"],
                    "outcome": outcome,
                }
        return merged.values()

    def pages_to_network(self):
        cards = (card for card in self.extract_performers() if card["slug"])
        latest_cards = latest_by_key(cards, "slug", "fetched_at", "page_id", "pos")
        casts = [
            slugify_cast(video["performers"])
            for video in self._canonical_videos().values()
        ]
        credits = group_by(
            ((slug, cast) for cast in casts for slug in cast), lambda pair: pair[0]
        )
        for slug in {*latest_cards, *credits}:
            performer_casts = [cast for _, cast in credits.get(slug, ())]
            neighbors = Counter(
                other for cast in performer_casts for other in cast - {slug}
            )
            card = latest_cards.get(
                slug, {"slug": slug, "site_rank": None, "profile_type": None}
            )
            yield card | {
                "videos": len(performer_casts),
                "degree": len(neighbors),
                "strength": neighbors.total(),
            }

    def daily_catalog_load(self):
        video_fetches = (
            fetch for fetch in self.fetches if fetch["page_kind"] == "video"
        )
        for day, fetches in group_by(
            video_fetches, lambda fetch: fetch["fetched_at"].date()
        ).items():
            records = [
                extract_detail_record(fetch["page"])
                for fetch in self._latest(fetches).values()
            ]
            valid_records = [record for record in records if record["status"] == "ok"]
            failed_count = sum(fetch["html"] is None for fetch in fetches)
            yield {
                "load_day": day,
                "fetches": len(fetches),
                "failed": failed_count,
                "superseded": len(fetches) - failed_count - len(records),
                "loaded_records": len(valid_records),
                "quarantined": len(records) - len(valid_records),
                "cast_rows": sum(
                    len(slugify_cast(record["performers"])) for record in valid_records
                ),
            }

    def stream_performer_feed(self):
        return filter_complete(
            self._rows("performer_listing", performer_cards, every_fetch=True)
        )

    def stream_video_feed(self):
        cards = filter_complete(
            self._rows("video_listing", video_cards, every_fetch=True)
        )
        return [self._record(card["url"]) | card for card in cards]

    def stream_photo_feed(self):
        return self._rows("album_listing", self._photo_chains, every_fetch=True)

    def stream_request_feeds(self):
        feeds = {
            "performers": self.stream_performer_feed(),
            "videos": self.stream_video_feed(),
            "photos": [
                photo | {"pos": photo["album_pos"], "url": photo["photo_url"]}
                for photo in self.stream_photo_feed()
            ],
        }
        url_matches = {
            fetch["page_id"]: re.fullmatch("(?s)(.*?)([1-9][0-9]*)?", fetch["url"])
            for fetch in self.fetches
        }
        for kind, feed in feeds.items():
            listings = group_by(feed, lambda entry: url_matches[entry["page_id"]][1])
            for request in table(self.data_dir, "listing_requests"):
                if request["kind"] != kind or not request["infinity"]:
                    continue
                last_page = (
                    2**31 - 1 if request["last_page"] is None else request["last_page"]
                )
                include_details = kind == "videos" and request["full_data"]
                for entry in listings.get(build_listing_prefix(request), ()):
                    page_num = int(url_matches[entry["page_id"]][2] or 0)
                    row = {
                        "preview_pos": 0,
                        "page_num": page_num,
                        "item_url": entry["url"],
                    }
                    row |= entry | request | EMPTY_DETAIL_RECORD | {"status": None}
                    if max(request["page"] or 1, 1) <= page_num <= last_page:
                        yield (
                            row | self._record(entry["url"]) if include_details else row
                        )

    def stream_capture_health(self):
        def get_group_key(fetch):
            return (
                fetch["fetched_at"].replace(minute=0, second=0, microsecond=0),
                fetch["page_kind"],
            )

        for (hour, kind), fetches in group_by(
            self.classify_pages(), get_group_key
        ).items():
            titles = [fetch["title"] or "" for fetch in fetches]
            yield {
                "hour_start": hour,
                "page_kind": kind,
                "fetches": len(fetches),
                "failed": sum(fetch["html"] is None for fetch in fetches),
                "blocked": sum("Too Many Requests" in title for title in titles),
                "end_pages": sum("Page Not Found" in title for title in titles),
                "html_bytes": sum(
                    len((fetch["html"] or "").encode()) for fetch in fetches
                ),
            }


JOBS = sorted(name for name in vars(ReferenceCrawl) if not name.startswith("_"))
