"""Parse formatted numbers as integers. Malformed or out-of-range input returns null."""

import re
from collections.abc import Mapping

from castnet.functions.literals import quote
from castnet.functions.text import SPACE, trim_whitespace

_INTEGER = f"^{SPACE}*+([+-]?[0-9]++)"


def parse_integer(text: str, sql_type: str = "bigint") -> str:
    """Parse a string containing only an optional sign and ASCII digits."""
    return _extract_and_cast(text, r"^([+-]?[0-9]++)\z", sql_type)


def padded_integer(text: str, sql_type: str = "bigint") -> str:
    """Parse an integer, allowing leading and trailing whitespace."""
    return _extract_and_cast(text, rf"{_INTEGER}{SPACE}*+\z", sql_type)


def leading_integer(text: str, sql_type: str = "bigint") -> str:
    """Parse the first token as an integer: `12 Videos` returns 12."""
    return _extract_and_cast(text, rf"{_INTEGER}(?:{SPACE}|\z)", sql_type)


def grouped_integer(text: str, sql_type: str = "bigint") -> str:
    """Parse an integer, ignoring commas and surrounding whitespace: `1,037` returns 1037."""
    return parse_integer(f"replace({trim_whitespace(text)}, ',', '')", sql_type)


def percent(text: str, sql_type: str = "int") -> str:
    """Parse the integer before the first percent sign: `87%` returns 87, `87.5%` returns null."""
    return _extract_and_cast(text, f"{_INTEGER}{SPACE}*+%", sql_type)


def parse_abbreviated_count(text: str, suffixes: Mapping[str, int]) -> str:
    """Parse the first token as an integer, or as a decimal scaled by its suffix and truncated.

    Uses decimal arithmetic because floating point would turn `4.1M` into 4,099,999.
    """
    if not suffixes:
        return leading_integer(text)
    suffix_pattern = "|".join(map(re.escape, suffixes))
    decimal_pattern = r"([0-9]++)(?:(\.[0-9]{1,18})[0-9]*+)?"
    pattern = quote(rf"^{SPACE}*+{decimal_pattern}({suffix_pattern})(?:{SPACE}|\z)")
    integer_part, fraction, suffix = (
        f"regexp_extract({text}, {pattern}, {n})" for n in (1, 2, 3)
    )
    factor = f"map({', '.join(f'{quote(s)}, {int(f)}L' for s, f in suffixes.items())})[{suffix}]"
    scaled_fraction = (
        f"cast('0' || {fraction} AS decimal(18, 18)) * cast({factor} AS decimal(19, 0))"
    )
    scaled = (
        f"try_add(try_multiply(try_cast({integer_part} AS bigint), {factor}), "
        f"cast({scaled_fraction} AS bigint))"
    )
    return f"if({text} RLIKE {pattern}, {scaled}, {leading_integer(text)})"


def _extract_and_cast(text: str, pattern: str, sql_type: str) -> str:
    return f"try_cast(nullif(regexp_extract({text}, {quote(pattern)}, 1), '') AS {sql_type})"
