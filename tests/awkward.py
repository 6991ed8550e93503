"""A small synthetic crawl of edge cases that tend to break jobs.

All names and pages are fictional, and much of the HTML and JSON is deliberately malformed. The data
includes nulls in every nullable column, duplicate and late-arriving rows, tied timestamps, and one
hot key per table with a third of the rows.
"""

import json
import random
from html import escape

from tests.naive.basics import BASE_URL
from tests.support import make_timestamp

NAMES = [f"Player {number}" for number in range(70)] + [
    "Zoë O'Neil",
    "РЕКА Зорвэ",
    "風景",
    "Al Ell",
]
EDGE_CASE_NAMES = [
    None,
    "",
    " ",
    "--",
    " PLAYER\xa00 ",
    "Playr 1",
    "Player 1x",
    "Al El",
    "Al Elll",
    "Zoe O Neil",
]
LABELS = [
    "Dance",
    " dance\n",
    "Short Film",
    "RIVER",
    "río",
    "a,b",
    'say "hi"',
    "\xa0",
    "",
    None,
]
TITLES = [
    "River & rain",
    'A "quoted", back\\slashed title\\',
    "two\nlines\r\nand\rmore\t",
    " padded river 🎬 ",
    "<b>not markup</b>",
    "night " * 7000,
    "",
    None,
]
COUNTS = [
    *(
        "7",
        " 12 Views",
        "+5",
        "-3",
        "007",
        "0",
        "4.1M",
        "3B",
        "0.0000005M",
        "16.7K\xa0Views",
        "1.M",
    ),
    *(
        "1,234",
        " 1,2 ",
        ", 5",
        "1.5",
        "2m",
        "٣",
        "9223372036854775807",
        "9223372036854775808",
    ),
    *(
        "9223372036.854775807B",
        "9223372036.854775808B",
        "1.99999999999999999999999M",
        "",
        None,
    ),
]
DURATIONS = [
    *(
        "PT5M3S",
        "PT754S",
        "PT1H02M03S",
        "PT100H",
        "PT",
        "pt5m",
        "PT3S5M",
        "PT1.5S",
        "PT9999999999S",
    ),
    *(
        "4:31",
        " 1:02:03\n",
        "75:10",
        "00:75:10",
        "05",
        "1:2",
        "596523:14:07",
        "596523:14:08",
        "",
        None,
    ),
]
DATES = [
    *(
        "2021-05-06",
        "2022-05-31",
        "2023-03-01T23:30:00-05:00",
        "2023-12-31",
        "2024-01-01",
    ),
    *("on 2024-02-29!", "2023-02-30 2023-02-01", "0000-01-01", "24-1-1", "", None),
]
SORTS = [
    None,
    "",
    "rank",
    "Most VIEWED",
    "recently viewed",
    "top rated",
    "rating",
    "LONGEST",
    "new",
]
KEYWORDS = [
    *(
        None,
        [],
        [None],
        [""],
        ["river"],
        ["RIVER", "rain"],
        ["pro"],
        ["home", "dance", "pro"],
    ),
    *(
        [" río ", None, "a~b*c"],
        ["nature", "river", "nature"],
        ["absent", "river"],
        ["short-film"],
    ),
]
LISTINGS = {
    "performers": [
        "/performers?page=",
        "/performers?o=mv&page=",
        "/performers?page=1&page=",
    ],
    "videos": [
        "/video?page=",
        "/video/search?search=river&page=",
        "/video/search?search=&page=",
    ],
    "photos": ["/albums/?search=&page=", "/albums/nature-nature?search=river+&page="],
}
PAGE_NUMBERS = ["1", "2", "3", "5", "8", "03", "0", "2147483647", "2147483648"]
DECOY_HTML = (
    '<!-- <div class="player"><a href="/watch.php?key=old">old</a><title>no</title> -->'
    "<script>var row = '<a href=\"/photo/0\"></div>';</script>"
    '<span title="<a href=/watch.x> >">1 < 2</span><br/>'
)


class EdgeCaseCrawlBuilder:
    """Generates test data. Each public method returns rows for the table of the same name."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def _skewed(self, options):
        return options[0] if self.random.random() < 1 / 3 else self.pick(options)

    def _mostly(self, default, *edge_cases):
        return default if self.random.random() < 0.9 else self.pick(edge_cases)

    def _some(self, factory, max_count):
        return [factory() for _ in range(self.random.randint(0, max_count))]

    def _log(
        self,
        rows,
        id_col="record_id",
        time_col="scraped_at",
        hours=range(-2400, 24, 12),
    ):
        records = [
            {**row, id_col: n, time_col: make_timestamp(self.pick(hours))}
            for n, row in enumerate(rows)
        ]
        with_duplicates = records + self.random.sample(records, len(records) // 10)
        return self.random.sample(with_duplicates, len(with_duplicates))

    def _slug(self):
        return self._mostly(
            f"player-{self._skewed(range(12))}", "", "al-ell", "zoë-o-neil", "a?b=1"
        )

    def _profile(self):
        return f"/{self.pick(['star', 'model'])}/{self._slug()}"

    def _video(self, num_videos=240):
        return f"/watch.php?key=v{self._skewed(range(num_videos))}"

    def _image(self, folder):
        return f"https://i1.cdn.example/{folder}/{self.pick(range(9))}" + self._mostly(
            ".jpg", ".JPG", ".png", ".jpg?x=1"
        )

    def _names(self):
        return self._some(
            lambda: self._mostly(self._skewed(NAMES), *EDGE_CASE_NAMES), 5
        )

    def _tag(self, name, content=None, **attributes):
        """Render an HTML element with random case, quoting and attribute order, sometimes unclosed."""
        name = self._mostly(name, name.upper())
        quote_char = self.pick("\"'")
        pairs = [
            f" {key.strip('_').replace('_', '-')}{self._mostly('=', ' = ')}"
            f"{quote_char}{escape(value)}{quote_char}"
            for key, value in attributes.items()
            if value is not None
        ]
        start_tag = f"<{name}{''.join(self.random.sample(pairs, len(pairs)))}>"
        is_unclosed = (
            name.lower() in ("li", "a", "span") and self.random.random() < 0.03
        )
        return (
            start_tag
            if content is None
            else start_tag + content + ("" if is_unclosed else f"</{name}>")
        )

    def _shown(self, default, edge_cases):
        return escape(self._mostly(default, *edge_cases) or "")

    def _page(self, body, title="Catalogue", head=""):
        title = self._mostly(title, None, "", "Too Many Requests", " Top Performers")
        title_tag = "" if title is None else self._tag("title", escape(title))
        html = f"<!DOCTYPE html><html><head>{title_tag}{head}</head><body>{DECOY_HTML}{body}</body></html>"
        truncate_at = html.find("<li", self.random.randrange(len(html)))
        return self._mostly(
            html, None, "", html[:truncate_at] if truncate_at > 0 else html
        )

    def _performer_card(self):
        tag = self._tag
        photo = tag(
            "img", src=self._mostly("x.gif", None, ""), data_thumb=self._image("p")
        )
        icons = self._some(
            lambda: tag("i", "", class_=self.pick(["icon verified", "trophy"])), 2
        )
        parts = [
            *(
                tag("span", self._shown(f" {n} ", COUNTS), class_="rank")
                for n in (3, 7)
            ),
            tag("a", photo, href=self._mostly("", BASE_URL, "/x") + self._profile()),
            tag("span", self._shown("0 Videos", COUNTS), class_="video-count"),
            tag(
                "span",
                self._shown("4.1M", COUNTS) + " <em>Views</em>",
                class_="view-count",
            ),
            tag("span", "".join(icons), class_=self._mostly("badges", "no-badges")),
        ]
        return tag("li", tag("div", "".join(parts)))

    def _video_card(self):
        tag = self._tag
        thumb = tag("img", src="x.gif", data_thumb=self._image("videos"))
        parts = [
            tag("a", "", href=self._mostly("/playlist/1", self._video())),
            tag("a", thumb, href=self._video(40), title=self._mostly("R&D", *TITLES)),
            tag(
                "var",
                self._mostly("1:01", "<i>HD</i> LIVE", "2:00<br>", ""),
                class_="duration",
            ),
            tag(
                "div", self._mostly("0%", "87.5%", " <b>9</b> % %", "9"), class_="value"
            ),
        ]
        return tag(
            "li", "".join(parts), class_=self._mostly("video-card\tcard", "card", None)
        )

    def _album_block(self):
        album = self._mostly(
            f"/album/{self._skewed(range(8))}", "/albums/misc", f"{BASE_URL}/album/1"
        )
        return self._tag(
            "div", f"<div></div>{self._tag('a', 'x', href=album)}", class_="album-block"
        )

    def _listing(self, kind):
        if kind == "photos":
            return self._page("".join(self._some(self._album_block, 6)))
        make_card = self._performer_card if kind == "performers" else self._video_card
        cards = self._tag("ul", "".join(self._some(make_card, 30)))
        section = self._tag(
            "div", cards, class_="wide section", id=self._mostly(kind, "other")
        )
        return self._page(
            f"<ul>{make_card()}</ul>{section}<div class='section'><ul>{make_card()}</ul></div>"
        )

    def _json_ld(self):
        views = {"userInteractionCount": self._mostly("1,037", 5, 1.5, "n/a", None)}
        data = {
            "author": self._mostly("O'Neil & Sons", {"name": "x"}, 7, ""),
            "duration": self._mostly("PT5M3S", *DURATIONS),
            "uploadDate": self._mostly("2024-03-01T23:30:00-05:00", *DATES),
            "interactionStatistic": self._mostly([views, 1], [], [{}, views], views),
        }
        text = json.dumps(data, indent=self.pick([None, 1]))
        return self._mostly(
            text, text[:-1], text * 2, f"[{text}]", "{'author': \"O'Neil\"}", "null"
        )

    def _video_page(self, path):
        tag = self._tag

        def make_link_list(class_name, values):
            links = (tag("a", escape(value or ""), class_="item") for value in values)
            return self._mostly(
                tag("div", "<div></div>" + "".join(links), class_=class_name), ""
            )

        head = [
            tag("link", rel="stylesheet", href="/site.css"),
            tag(
                "link",
                rel="canonical",
                href=BASE_URL + self._mostly(path, self._video()),
            ),
            tag(
                "link",
                rel=self._mostly("x preload", "preloaded"),
                href=self._mostly("a&b", None),
            ),
            tag(
                "script",
                self._json_ld(),
                type=self._mostly("application/ld+json", "module"),
            ),
        ]
        player = [
            tag("span", self._shown("4.5K", COUNTS), class_="count"),
            tag("span", "2&nbsp;years &#x61;go", class_="age"),
            tag("span", "6", class_="likes", data_count=self._mostly(" 6 ", *COUNTS)),
            make_link_list("production", self._mostly(["homemade", "x"], [])),
            *(
                tag("a", f"\n<i></i>{escape(n or '')} ", class_="btn cast")
                for n in self._names()
            ),
            make_link_list("categories", self._some(lambda: self.pick(LABELS), 3)),
            make_link_list("tags", self._some(lambda: self.pick(LABELS), 3)),
        ]
        body = tag("div", "".join(player), class_=self._mostly("player", "Player"))
        return self._page(
            body + "<a class=cast>Guest</a>", self.pick(TITLES[:5]), "".join(head)
        )

    def _link_page(self, make_href, title="Links"):
        hrefs = self._some(
            lambda: self._mostly(make_href(), BASE_URL + make_href(), "", None), 9
        )
        return self._page(
            "".join(self._tag("a", "x", href=href) for href in hrefs), title
        )

    def captures(self):
        pages = [
            (listing + number, self._listing(kind))
            for kind, listings in LISTINGS.items()
            for listing in listings
            for number in PAGE_NUMBERS + PAGE_NUMBERS[:3]
        ]
        for _ in range(120):
            title = self._mostly(
                "Videos", "Oops: Page Not Found", "Top Performers and Models"
            )
            path = f"{self._profile()}/videos?page={self.pick(PAGE_NUMBERS)}"
            pages.append((path, self._link_page(self._video, title)))
        pages += [
            (path, self._video_page(path))
            for path in (self._video(60) for _ in range(300))
        ]
        for number in range(6):
            previews = self._link_page(lambda: f"/photo/{self._skewed(range(14))}")
            pages.append((f"/album/{number}", previews))
        for number in range(12):
            images = (
                self._tag("img", src=self._image(f)) for f in ("logo", "pics/albums")
            )
            pages.append((f"/photo/{number}", self._page("".join(images))))
        rows = [{"url": BASE_URL + path, "html": html} for path, html in pages]
        rows.append(
            {
                "url": "https://other.example/watch.php?key=v0",
                "html": self._video_page("/"),
            }
        )
        return self._log(rows, "page_id", "fetched_at", [0, 1, 23.999999, 24, 30.5, 72])

    def pages(self):
        def make_menu_item():
            inner = self._mostly("", "<ul><li>in&shy;ner<li>most</ul>", DECOY_HTML)
            return self._tag(
                "li",
                self._tag("a", " &euro;&#150;5\xa0", href=self.pick(LABELS)) + inner,
            )

        menus = (
            self._tag("nav", self._tag("ul", "".join(self._some(make_menu_item, 6))))
            for _ in range(30)
        )
        return [
            {"page_id": n, "html": self._page(menu * 2)} for n, menu in enumerate(menus)
        ]

    def listing_requests(self):
        return [
            {
                "request_id": number,
                "kind": self._mostly(self.pick([*LISTINGS]), None, "Videos"),
                "keywords": self._skewed(KEYWORDS),
                "sort_by": self._skewed(SORTS),
                "page": self._skewed([None, -2, 0, 2, 4, 9]),
                "last_page": self._skewed([None, -1, 1, 3, 8]),
                "quantity": self.pick([None, -1, 0, 3, 40, 2**31 - 1]),
                "infinity": self.pick([None, False, False, True]),
                "full_data": self.pick([None, False, True]),
            }
            for number in range(400)
        ]

    def performer_lookups(self):
        types = [None, "star", "model", "MODEL", " star", "studio", ""]
        slugs = (
            self._mostly(self._slug(), None, "PLAYER-1", "a/b", "x") for _ in range(150)
        )
        return [
            {"lookup_id": n, "slug": slug, "profile_type": self._skewed(types)}
            for n, slug in enumerate(slugs)
        ]

    def video_lookups(self):
        urls = [
            None,
            "",
            self._video(),
            BASE_URL + "/album/1",
            "https://other.example/watch.php?key=v0",
        ]
        return [
            {
                "lookup_id": number,
                "url": self.pick([BASE_URL + self._video(), self.pick(urls)]),
                "viewkey": self.pick([None, "", "v1", "v7"]),
            }
            for number in range(400)
        ]

    def performer_records(self):
        return self._log(
            {
                "slug": self._mostly(self._slug(), None, "Player-1"),
                "site_rank": self._mostly(
                    self.pick(range(9)), None, -(2**31), 2**31 - 1
                ),
                "profile_type": self._mostly("star", "model", None),
                "video_count": self._mostly(self.pick(range(3)), None),
                "view_count": self._mostly(self.pick(range(5)) * 2**33, None),
                "verified": self._mostly(False, True),
                "trophy": self._mostly(False, False, True),
                "url": self._mostly(BASE_URL + self._profile(), None, ""),
                "photo": self._mostly(self._image("p"), None),
            }
            for _ in range(400)
        )

    def video_records(self):
        rows = [
            {
                "url": self._mostly(BASE_URL + self._video(), None, "", 'odd,"url"\n'),
                "title": self._mostly(self.pick(TITLES[:5]), *TITLES),
                "author": self._skewed(
                    ["Studio", "studio", 'The "A", Team ', "", None]
                ),
                "duration": self.pick(DURATIONS),
                "upload_date": self.pick(DATES),
                "views_text": self.pick(COUNTS),
                "accurate_views": self._mostly(
                    self.pick(range(0, 900, 30)), None, -1, 2**40
                ),
                "likes": self.pick(COUNTS),
                "accurate_likes": self.pick(COUNTS),
                "production": self.pick(["professional", "homemade", "Homemade", None]),
                "performers": self._mostly(self._names(), None, [""], NAMES[1:6]),
                "categories": self._mostly(
                    self._some(lambda: self._skewed(LABELS), 3), None
                ),
                "tags": self._mostly(
                    self._some(lambda: self.pick(LABELS + NAMES), 6), None, NAMES
                ),
            }
            for _ in range(900)
        ]
        disconnected_casts = [
            ["Solo"],
            ["Duo A", "Duo B"],
            *([f"Link {n}", f"Link {n + 1}"] for n in range(7)),
        ]
        disconnected_casts.append([f"Extra {number}" for number in range(70)])
        rows += [
            {"url": f"{BASE_URL}/apart/{n}", "performers": cast}
            for n, cast in enumerate(disconnected_casts)
        ]
        return self._log(rows)

    def card_records(self):
        return self._log(
            {
                "listing_url": BASE_URL
                + self._skewed(LISTINGS["videos"])
                + self.pick(PAGE_NUMBERS),
                "pos": self.pick(range(12)),
                "url": self._mostly(BASE_URL + self._video(), None, ""),
                "title": self._mostly("Card", "", None),
                "rating": self._mostly(self.pick(range(0, 101, 20)), None),
                "duration": self._mostly("4:31", "LIVE", None),
                "img_url": self._mostly(self._image("videos"), None),
            }
            for _ in range(600)
        )

    def link_records(self):
        edge_cases = [
            None,
            "",
            "#",
            "/album/7",
            "/albums/",
            "/photo/13",
            "/model/superstar/",
            "HTTP://x/star/a",
        ]
        images = [self._image(folder) for folder in ("p", "videos", "pics/albums")]
        return self._log(
            {
                "page_url": f"{BASE_URL}{self._profile()}/videos?page={self.pick(PAGE_NUMBERS)}",
                "pos": number % 7,
                "href": self._mostly(
                    self._video(300), BASE_URL + self._video(), *edge_cases, *images
                ),
            }
            for number in range(1500)
        )

    def directory_entries(self):
        def make_payload():
            star = {
                "star_name": self._skewed(NAMES[-5:] + EDGE_CASE_NAMES),
                "star_url": self._mostly(BASE_URL + self._profile(), None),
                "gender": self.pick(["female", "male", None]),
                "videos_count_all": self.pick(
                    [3, "+4", " 5", "n/a", 1.5, 2**31, True, [1], None]
                ),
            }
            text = json.dumps({"star": star}, ensure_ascii=self.pick([True, False]))
            malformed = (
                text[:-1],
                text + "x",
                text * 2,
                f"[{text}]",
                '{"star": 1}',
                "{}",
                "",
                None,
            )
            return self.pick([text, text, self.pick(malformed)])

        return [
            {"entry_id": number, "payload": make_payload()} for number in range(200)
        ]

    def connection_requests(self):
        slugs = [
            "player-0",
            "player-9",
            "player-41",
            "solo",
            "link-0",
            "link-7",
            "nobody",
            None,
        ]
        return [
            {
                "request_id": number,
                "from_slug": self._mostly(self._skewed(slugs), f"extra-{number % 70}"),
                "to_slug": self.pick(slugs),
                "max_hops": self._skewed([None, -1, 0, 1, 2, 7]),
            }
            for number in range(200)
        ]
