"""Text normalisation: trimming, slugs, labels and search tokens."""

from castnet.functions.literals import quote

# Unicode White_Space characters. Spark's built-in `trim` removes only ASCII spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
SPACE = r"\p{IsWhite_Space}"

_WORD = quote(r"[\p{L}\p{N}]+")
_NOT_WORD = quote(r"[^\p{L}\p{N}]+")


def trim_whitespace(text: str) -> str:
    """Remove leading and trailing Unicode whitespace."""
    return f"btrim({text}, {quote(WHITE_SPACE)})"


def slug(name: str) -> str:
    """Convert a display name to a profile URL slug: `Ann O'Neil` becomes `ann-o-neil`."""
    return f"btrim(regexp_replace(lower({name}), {_NOT_WORD}, '-'), '-')"


def label(value: str) -> str:
    """Trim and lowercase a category or tag for comparison."""
    return f"lower({trim_whitespace(value)})"


def cast_slugs(names: str) -> str:
    """Convert an array of names to sorted, distinct, non-empty slugs. Never returns null."""
    return _sorted_distinct_non_empty(f"transform({names}, name -> {slug('name')})")


def normalize_labels(values: str) -> str:
    """Convert categories or tags to sorted, distinct, non-empty labels. Never returns null."""
    return _sorted_distinct_non_empty(f"transform({values}, value -> {label('value')})")


def words(text: str) -> str:
    """Split text into sorted, distinct, lowercase alphanumeric tokens. Never returns null."""
    return _sorted_distinct_non_empty(f"regexp_extract_all(lower({text}), {_WORD}, 0)")


def _sorted_distinct_non_empty(values: str) -> str:
    return f"coalesce(sort_array(array_distinct(filter({values}, kept -> kept != ''))), array())"
