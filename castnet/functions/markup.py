"""HTML extraction with JVM regular expressions, for lookups that do not depend on nesting.

Each pattern scans the page token by token, so markup inside comments, scripts and attribute values
is never mistaken for an element. Possessive quantifiers keep the scan linear and prevent stack
overflows on pages of any size. For nested elements, see `castnet.functions.elements`.
"""

import re
from html.entities import entitydefs, html5

from castnet.functions.literals import quote

# These regex fragments behave the same in Java and Python with the `i` and `s` flags.
NAME_END = r"(?=[\s/>])"
ATTRIBUTES = r"""(?:[^>=]+|=\s*(?:"[^"]*"?|'[^']*'?|[^\s>]*))*+"""
ATTRIBUTE_NAME = r"(?:[^\s/>=]++|(?==))"
ATTRIBUTE_VALUE = r"""\s*+=\s*+["']?+((?<=")[^"]*+|(?<=')[^']*+|[^\s>]*+)["']?+"""
ENTITY = r"&(?:#[0-9]++;?|#[xX][0-9a-fA-F]++;?|[A-Za-z][A-Za-z0-9]++(?:;|(?!=)))"


def _raw_text_pattern(name: str) -> str:
    return f"(?:[^<]+|<(?!/{name}{NAME_END}))*+"


def _start_tag_pattern(name: str) -> str:
    return f"<{name}{NAME_END}{ATTRIBUTES}>"


# Matches any non-text token. An unclosed construct extends to the end of the page.
MARKUP = "|".join(
    [
        "<!--(?:[^-]+|-(?!->))*+(?:-->)?+",
        *(
            _start_tag_pattern(name) + _raw_text_pattern(name)
            for name in ("script", "style")
        ),
        f"</?[a-z]{ATTRIBUTES}>?+",
        "<[!?/][^>]*+>?+",
    ]
)

NAMED_ENTITIES = {"&" + name: text for name, text in html5.items()}

# HTML decodes the numeric entities 128 to 159 as Windows-1252.
WINDOWS_CHARACTERS = "".join(
    bytes([code]).decode("cp1252", "ignore") or chr(code) for code in range(128, 160)
)

# Store named entities as one string of " &name;=value" entries, which is far cheaper to send to tasks
# than a map literal. Lookups search from the end, so the most common come last: HTML 4, then XML.
_ENTITIES_BY_RARITY = sorted(
    html5, key=lambda name: (html5[name] in "&<>\"'", name[:-1] in entitydefs)
)
_ENTITY_TABLE = quote(
    "".join(f" &{name}={html5[name]}" for name in _ENTITIES_BY_RARITY)
)


def attribute_values(html: str, tag: str, attribute: str) -> str:
    """Extract the undecoded attribute value from every `tag` that has it, in document order."""
    tag_pattern = f"<{tag}{NAME_END}(?={_attribute_pattern(attribute)}(?:{ATTRIBUTE_VALUE})?+){ATTRIBUTES}>"
    return f"regexp_extract_all({html}, {_next_match_pattern(tag_pattern)}, 1)"


def head_markup(html: str) -> str:
    """Extract the inner HTML of the page's `head`, or an empty string if there is none."""
    return f"regexp_extract({html}, {_next_match_pattern(_start_tag_pattern('head'), _until_end_tag_pattern('head|html'))}, 1)"


def title_element(html: str) -> str:
    """Extract the first title's markup (empty if missing). Pass the result to `element_text`."""
    pattern = _next_match_pattern(
        f"(?={_start_tag_pattern('title')})",
        _until_end_tag_pattern("title|head|body|html"),
    )
    return f"regexp_extract({html}, {pattern}, 1)"


def element_text(element: str) -> str:
    """Extract the decoded text from an element's markup, or null if the markup is empty."""
    return decode_entities(raw_element_text(element))


def raw_element_text(element: str) -> str:
    """Extract text like `element_text`, but without decoding entities."""
    return f"regexp_replace(if({element} = '', NULL, {element}), {quote(f'(?is){MARKUP}')}, '')"


def link_target(html: str, relation: str) -> str:
    """Extract the undecoded href of the first `link` whose `rel` contains the token `relation`."""
    token = f"(?-i:{re.escape(relation)})"
    quoted_patterns = (rf"{q}(?:[^{q}]*?\s)?{token}[\s{q}]" for q in "\"'")
    rel_lookahead = rf"(?={_attribute_pattern('rel')}\s*+=\s*+(?:{'|'.join(quoted_patterns)}|{token}[\s>]))"
    pattern = _next_match_pattern(
        f"(?=<link{NAME_END}{rel_lookahead})", f"({_start_tag_pattern('link')})"
    )
    tag = f"regexp_extract({html}, {pattern}, 1)"
    return f"get({attribute_values(tag, 'link', 'href')}, 0)"


def script_body(html: str, media_type: str) -> str:
    """Extract the body of the first script of the given type, or an empty string if missing."""
    value = f"(?-i:{re.escape(media_type)})"
    type_lookahead = rf"""(?={_attribute_pattern("type")}\s*+=\s*+(?:"{value}"|'{value}'|{value}[\s>]))"""
    pattern = _next_match_pattern(
        f"<script{NAME_END}{type_lookahead}{ATTRIBUTES}>",
        f"({_raw_text_pattern('script')})",
    )
    return f"regexp_extract({html}, {pattern}, 1)"


def decode_entities(text: str) -> str:
    """Decode named and numeric HTML entities."""
    tokens = f"regexp_extract_all({text}, {quote(f'{ENTITY}|&|[^&]++')}, 0)"
    named_lookup = (
        f"substring_index(substring_index({_ENTITY_TABLE}, piece || '=', -1), ' ', 1)"
    )
    replacement = f"""CASE
        WHEN startswith(piece, '&#') THEN {_decode_numeric_entity("piece")}
        WHEN startswith(piece, '&') AND piece != '&' THEN array_remove(array({named_lookup}, piece), '')[0]
        ELSE piece END"""
    decoded = f"array_join(transform({tokens}, piece -> {replacement}), '')"
    return f"if(contains({text}, '&'), {decoded}, {text})"


def _decode_numeric_entity(entity: str) -> str:
    digits = f"regexp_extract({entity}, '^&#[xX]?0*([0-9a-fA-F]{{1,7}});?$', 1)"
    code_point = (
        f"cast(conv('0' || {digits}, if({entity} RLIKE '[xX]', 16, 10), 10) AS int)"
    )
    character = f"""CASE
        WHEN code = 0 OR code > {0x10FFFF} OR code BETWEEN {0xD800} AND {0xDFFF} THEN '\ufffd'
        WHEN code BETWEEN 128 AND 159 THEN substr({quote(WINDOWS_CHARACTERS)}, code - 127, 1)
        ELSE decode(unhex('0000FEFF' || lpad(hex(code), 8, '0')), 'UTF-32') END"""
    return f"transform(array({code_point}), code -> {character})[0]"


def _attribute_pattern(name: str) -> str:
    """Build a pattern matching from the end of a tag name through the first attribute name `name`."""
    target_attr = rf"{re.escape(name)}(?=[\s/>=])"
    other_attr = (
        f"(?!{target_attr}){ATTRIBUTE_NAME}(?:{_make_non_capturing(ATTRIBUTE_VALUE)})?+"
    )
    return rf"(?:[\s/]++|{other_attr})*+{target_attr}"


def _tokens_before_pattern(stop_pattern: str) -> str:
    return f"(?:[^<]+|(?!{_make_non_capturing(stop_pattern)})(?:{MARKUP}|<))*+"


def _next_match_pattern(target: str, suffix: str = "") -> str:
    """Build a quoted pattern matching from the end of the last match through the next `target`."""
    return quote(rf"(?is)\G{_tokens_before_pattern(target)}{target}{suffix}")


def _until_end_tag_pattern(end_tags: str) -> str:
    return f"({_tokens_before_pattern(f'</(?:{end_tags}){NAME_END}')})"


def _make_non_capturing(pattern: str) -> str:
    return re.sub(r"(?<!\\)\((?!\?)", "(?:", pattern)
