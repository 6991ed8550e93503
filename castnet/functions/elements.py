"""Extract nested HTML elements, the only step that built-in expressions cannot handle.

A regular expression cannot find where a nested `div` ends, and Spark's XPath functions require
well-formed XML. This Arrow UDF pairs start and end tags and returns raw text and attribute values
as nested structs. Filtering, validation and casting are left to Spark expressions.
"""

import re
import sys
from bisect import bisect_right
from collections import defaultdict
from itertools import batched
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from castnet.functions.markup import (
    ATTRIBUTE_NAME,
    ATTRIBUTE_VALUE,
    ATTRIBUTES,
    ENTITY,
    MARKUP,
    NAME_END,
    NAMED_ENTITIES,
    WINDOWS_CHARACTERS,
)

# Serialise this module with the UDF so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TEXT = "text()"
TRAILING_TEXT = "trailing-text()"

# Limit the Python objects a worker holds in memory, regardless of the Arrow batch size.
PAGES_PER_SLICE = 32
TAG_CACHE_SIZE = 4096

# HTML elements that have no end tag.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)

_FLAGS = re.IGNORECASE | re.DOTALL | re.ASCII
_MARKUP = re.compile(f"({MARKUP})", _FLAGS)
_TAG = re.compile(rf"<(/?)([a-z][^\s/>=]*+){NAME_END}({ATTRIBUTES})>", _FLAGS)
_ATTRIBUTE = re.compile(f"({ATTRIBUTE_NAME})(?:{ATTRIBUTE_VALUE})?+", _FLAGS)
_SELF_CLOSING = re.compile(r"""(?:^|[\s"'])/\Z""", _FLAGS)
_CLASS_TOKEN = re.compile(r"\S+", _FLAGS)
_ENTITY = re.compile(ENTITY)
_SELECTOR = re.compile(r"[\w-]+([.#][\w-]+)*")


class Selection(NamedTuple):
    """Elements matching a `tag.class#id` selector, and the fields to read from each.

    A field is `TEXT`, `TRAILING_TEXT` (the text after all inner tags), the name of an attribute,
    or a further selection among the element's descendants.
    """

    selector: str
    fields: dict
    only_first: bool

    def selectors(self) -> set[str]:
        nested_selectors = (
            f.selectors() for f in self.fields.values() if not isinstance(f, str)
        )
        return {self.selector}.union(*nested_selectors)

    def arrow_type(self) -> pa.DataType:
        struct_type = pa.struct(
            (name, pa.string() if isinstance(field, str) else field.arrow_type())
            for name, field in self.fields.items()
        )
        return struct_type if self.only_first else pa.list_(struct_type)


def first(selector: str, /, **fields: str | Selection) -> Selection:
    """Select the first match as a struct, or null if nothing matches."""
    return Selection(selector, fields, only_first=True)


def select_all(selector: str, /, **fields: str | Selection) -> Selection:
    """Select all matches in document order, as an array of structs."""
    return Selection(selector, fields, only_first=False)


def select_elements(html: Column | str, selection: Selection) -> Column:
    """Extract `selection` from an HTML column in a single pass over each page."""
    for selector in selection.selectors():
        if not _SELECTOR.fullmatch(selector):
            raise ValueError(
                f"Expected a selector of the form tag.class#id, got {selector!r}"
            )
    result_type = selection.arrow_type()

    def extract_elements(pages: pa.Array) -> pa.Array:
        tags = _TagCache(selection.selectors())
        # Match the JVM: decode invalid UTF-8 to replacement characters instead of raising.
        encoded = (page.as_py() or b"" for page in pages.cast(pa.large_binary()))
        results = (
            _ParsedPage(page.decode(errors="replace"), tags).select(selection)
            for page in encoded
        )
        chunks = [
            pa.array(batch, result_type) for batch in batched(results, PAGES_PER_SLICE)
        ]
        return pa.chunked_array(chunks, result_type).combine_chunks()

    return arrow_udf(extract_elements, from_arrow_type(result_type))(html)


class _TagCache(dict):
    """Cache mapping tag markup to `(name, depth change, attributes, matching selectors)`.

    Pages from the same site share most of their tags, so most tags are parsed only once.
    """

    def __init__(self, selectors: set[str]):
        self.rules = defaultdict(list)
        for selector in selectors:
            name, *parts = re.split("(?=[.#])", selector)
            self.rules[name.lower()].append((selector, frozenset(parts)))

    def __missing__(self, markup: str) -> tuple:
        tag_match = _TAG.fullmatch(markup)
        if not tag_match:
            return "", 0, None, ()
        if len(self) >= TAG_CACHE_SIZE:
            self.clear()
        closing, name, raw_attrs = tag_match.groups()
        name, attributes, matches = name.lower(), None, ()
        if not closing and name in self.rules:
            attributes = {
                key.lower(): value
                for key, value in reversed(_ATTRIBUTE.findall(raw_attrs))
            }
            parts = {
                "." + token
                for token in _CLASS_TOKEN.findall(
                    _get_attribute(attributes, "class", "")
                )
            }
            parts.add("#" + _get_attribute(attributes, "id", ""))
            matches = [
                selector for selector, required in self.rules[name] if required <= parts
            ]
        is_empty = name in VOID_ELEMENTS or (
            raw_attrs.endswith("/") and _SELF_CLOSING.search(raw_attrs)
        )
        self[markup] = parsed = (
            name,
            -1 if closing else 0 if is_empty else 1,
            attributes,
            matches,
        )
        return parsed


class _ParsedPage:
    """A page split into tags and text. Elements are identified by their start tag's index."""

    def __init__(self, html: str, tags: _TagCache):
        tokens = _MARKUP.split(html)
        self.texts = tokens[::2]
        self.tags = [tags[markup] for markup in tokens[1::2]]
        self.matches = defaultdict(list)
        self.ends = {}
        self._pair_tags()

    def _pair_tags(self) -> None:
        """Pair start and end tags, and index the elements that match each selector.

        An unclosed element ends with its parent. An `li` also ends at the next item in its list.
        """
        stack = []
        open_by_name = defaultdict(lambda: [-1])
        ends = self.ends
        for index, (name, depth_change, _, selectors) in enumerate(self.tags):
            open_indices = open_by_name[name]
            start = open_indices[-1]
            if start >= 0 and (
                depth_change < 0
                or (
                    name == "li"
                    and all(open_by_name[n][-1] < start for n in ("ul", "ol", "menu"))
                )
            ):
                while open_indices[-1] == start:
                    ends[stack.pop().pop()] = index
            if depth_change > 0:
                open_indices.append(index)
                stack.append(open_indices)
            elif selectors:
                ends[index] = index
            for selector in selectors:
                self.matches[selector].append(index)

    def select(self, selection: Selection, parent: int = -1):
        matches = self.matches[selection.selector]
        low = bisect_right(matches, parent)
        high = bisect_right(matches, self.ends.get(parent, len(self.tags)) - 1, low)
        if selection.only_first:
            return self._read(matches[low], selection.fields) if low < high else None
        return [self._read(element, selection.fields) for element in matches[low:high]]

    def _read(self, element: int, fields: dict) -> dict:
        record = {}
        for name, field in fields.items():
            if not isinstance(field, str):
                record[name] = self.select(field, element)
            elif field in (TEXT, TRAILING_TEXT):
                texts = self.texts[
                    element + 1 : self.ends.get(element, len(self.tags)) + 1
                ]
                record[name] = "".join(
                    map(_decode_entities, texts if field == TEXT else texts[-1:])
                )
            else:
                record[name] = _get_attribute(self.tags[element][2], field)
        return record


def _get_attribute(
    attributes: dict, name: str, default: str | None = None
) -> str | None:
    return _decode_entities(attributes[name]) if name in attributes else default


def _decode_entities(text: str) -> str:
    return _ENTITY.sub(_decode_entity, text) if "&" in text else text


def _decode_entity(match: re.Match) -> str:
    entity = match.group()
    if entity[1] != "#":
        return NAMED_ENTITIES.get(entity, entity)
    digits = entity.lstrip("&#xX0").rstrip(";")
    code_point = (
        int(digits, 16 if entity[2] in "xX" else 10) if 0 < len(digits) < 8 else 0
    )
    if code_point == 0 or code_point > 0x10FFFF or 0xD800 <= code_point <= 0xDFFF:
        return "\ufffd"
    return (
        WINDOWS_CHARACTERS[code_point - 128]
        if 128 <= code_point < 160
        else chr(code_point)
    )
