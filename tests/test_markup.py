"""Test the SQL expression and Python HTML parsers on synthetic, deliberately malformed markup."""

import random

import pytest
from pyspark.sql.functions import array_compact, expr

from castnet.functions import markup
from castnet.functions.elements import (
    TEXT,
    TRAILING_TEXT,
    select_all,
    first,
    select_elements,
)
from castnet.operators.extract import extract_blocks, extract_links
from castnet.operators.pages import all_rows
from tests.support import make_input_df, collect_sorted_tuples

ANCHOR_CASES = {
    "<A HREF=/plain/>x<a\nclass='a' href = 'single'><a href=\"double\"id=1>": [
        "/plain/",
        "single",
        "double",
    ],
    '<a href><a href=""><a><a data-href=no hreflang=no><abbr href=no><a href=>': [
        "",
        "",
        "",
    ],
    '<a href=first href=second><a title="href=no >" href="it\'s">': ["first", "it's"],
    "<a href=x?a='b&c=\"d><a href=next>": ["x?a='b&c=\"d", "next"],
    '<!-- <a href=no> --><p title="<a href=no>"><a href=yes><!-- <a href=no>': ["yes"],
    "<SCRIPT>'<!--</p><a href=no>'</SCRIPT ><style><a href=no></style><a href=yes>": [
        "yes"
    ],
    "<!-- <script> --><a href=yes><script><a href=no>": ["yes"],
    '1 < 2 <a href=yes> <a href="cut off': ["yes"],
    '<a href="?a=1&amp;b=2&copy=3&amp;amp;&x;&">': ["?a=1&b=2&copy=3&amp;&x;&"],
    '<a href="&sol;&#47;&#x2F&#0000047;&apos;&eacute &#127916;&#150;&#xFEFF;">': [
        "////'é 🎬\N{EN DASH}\N{ZERO WIDTH NO-BREAK SPACE}"
    ],
    '<a href="&#0;&#xD800;&#x110000;&#99999999999999999999;">': [
        "\N{REPLACEMENT CHARACTER}" * 4
    ],
    "": [],
}


def evaluate_column(spark, pages, column):
    pages_df = make_input_df(
        spark,
        "pages",
        [{"page_id": page_id, "html": html} for page_id, html in enumerate(pages)],
    )
    values = pages_df.withColumn("value", column).orderBy("page_id").toArrow()["value"]
    return dict(zip(pages, values.to_pylist()))


def test_sql_parser_extracts_anchor_hrefs(spark):
    raw_hrefs_sql = markup.attribute_values("html", "a", "href")
    hrefs_col = expr(
        f"transform({raw_hrefs_sql}, href -> {markup.decode_entities('href')})"
    )
    assert evaluate_column(spark, ANCHOR_CASES, hrefs_col) == ANCHOR_CASES


def test_python_parser_extracts_anchor_hrefs(spark):
    actual = evaluate_column(
        spark,
        ANCHOR_CASES,
        select_elements("html", select_all("a", href="href"))["href"],
    )
    assert {
        page: [href for href in hrefs if href is not None]
        for page, hrefs in actual.items()
    } == ANCHOR_CASES


def test_sql_and_python_parsers_agree_on_random_markup(spark):
    rng = random.Random(5)
    tags = ["<a ", "<A\thref=", "</a", "<!--", "-->", "<script", "</script"]
    tokens = [*"<>/=\"' \n&;#x1é", "href", "amp", *tags]
    pages = ["".join(rng.choices(tokens, k=40)) for _ in range(20_000)]
    raw_hrefs_sql = markup.attribute_values("html", "a", "href")
    sql_hrefs_col = expr(
        f"transform({raw_hrefs_sql}, href -> {markup.decode_entities('href')})"
    )
    python_hrefs_col = array_compact(
        select_elements("html", select_all("a", href="href"))["href"]
    )
    expected = evaluate_column(spark, pages, sql_hrefs_col)
    for page, hrefs in evaluate_column(spark, pages, python_hrefs_col).items():
        assert hrefs == expected[page], repr(page)


def test_invalid_utf8_bytes_are_replaced(spark):
    html_sql = "string(binary('<nav><li><a href=a') || X'FF' || binary('>b'))"
    pages_df = spark.range(1).selectExpr("id AS page_id", f"{html_sql} AS html")
    expected = [("a\N{REPLACEMENT CHARACTER}",)]
    assert (
        collect_sorted_tuples(extract_blocks(pages_df, "nav", "li"), "href") == expected
    )
    assert (
        collect_sorted_tuples(extract_links(pages_df, choose=all_rows), "href")
        == expected
    )


def test_rejects_unsupported_selectors():
    with pytest.raises(ValueError, match="tag.class#id"):
        select_elements("html", first("nav", items=select_all("ul > li", text=TEXT)))


def test_extracts_title_text(spark):
    expected = {
        "<title> A &amp; B\n</title><title>second</title>": " A & B\n",
        "<!-- <title>no</title> --><TITLE lang=en></TITLE>": "",
        "<head><title>left <b>open</b><!-- x --></head><body>text": "left open",
        "<title>cut off": "cut off",
        "<titles>no</titles>": None,
    }
    assert (
        evaluate_column(
            spark, expected, expr(markup.element_text(markup.title_element("html")))
        )
        == expected
    )


def test_extracts_canonical_link_from_head(spark):
    expected = {
        "<head><link rel='x canonical' href=a><link rel=canonical href=b></head>": "a",
        '<head><link rel="canonicals" href=a><link href="" REL=canonical>': "",
        "<head><link rel=canonical><link rel=canonical href=b></head>": None,
        "<head><link title='rel=canonical' href=a></head><link rel=canonical href=b>": None,
        "<header><link rel=canonical href=a></header>": None,
    }
    canonical_col = expr(markup.link_target(markup.head_markup("html"), "canonical"))
    assert evaluate_column(spark, expected, canonical_col) == expected


def test_text_extraction_respects_nested_element_boundaries(spark):
    expected = {
        "<div class=a>1<div>2</div>3</div>4": ("123", "3"),
        "<p><div class='b a'>1<i>2</p>3": ("12", "2"),
        "<div class=a>1</span><script>2</script><!--3-->&lt;4": ("1<4", "<4"),
        "<div class='a'/>1": ("", ""),
        "<div class=a>1<br></div>": ("1", ""),
        "<div class=A></div><div class=a-b></div><div class='a\xa0b'></div>": None,
    }
    element_col = select_elements("html", first("div.a", text=TEXT, tail=TRAILING_TEXT))
    actual = evaluate_column(spark, expected, element_col)
    assert {
        page: value and tuple(value.values()) for page, value in actual.items()
    } == expected


@pytest.mark.parametrize(
    ("container", "item", "blocks"),
    [
        ("nav", "li", [("abc", "1"), ("b", None), ("c", "1"), ("d", None)]),
        ("nav#second", "li", [("e", None)]),
        (None, "li.x", [("z", None), ("d", None)]),
        ("aside", "li", []),
    ],
)
def test_extracts_blocks_matching_selectors(spark, container, item, blocks):
    html = (
        "<ul><li class=x>z</ul><nav><ul><li> a<ul><li>b<li><a>c</a><a href=1></ul><li class=x>d"
        "</nav><nav id=second><li>e"
    )
    pages_df = make_input_df(
        spark, "pages", [{"page_id": 1, "html": html}, {"page_id": 2}]
    )
    actual = collect_sorted_tuples(
        extract_blocks(pages_df, container, item), "pos", "block_text", "href"
    )
    assert actual == [(pos, *block) for pos, block in enumerate(blocks)]


def test_parses_large_page_without_truncation(spark):
    filler = f"<script>{'a<b-' * 200_000}</script><!--{'- ' * 200_000}-->{'<p x=1><' * 100_000}"
    html = f"<nav>{filler}{'</i>' * 100_000}<li><a {'y=2 ' * 50_000}href=/last>end"
    pages_df = make_input_df(spark, "pages", [{"page_id": 1, "html": html}])
    assert collect_sorted_tuples(extract_links(pages_df, "^/l", all_rows), "href") == [
        ("/last",)
    ]
    assert collect_sorted_tuples(
        extract_blocks(pages_df, "nav", "li"), "block_text", "href"
    ) == [("end", "/last")]
