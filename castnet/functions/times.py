"""Expressions for durations, dates and UTC periods, all independent of the session time zone."""

from castnet.functions.literals import quote
from castnet.functions.text import SPACE

# Both patterns capture hours, minutes and seconds, in that order.
_ISO = "PT(?=[0-9])(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+)S)?"
_CLOCK = "(?:([0-9]+):(?=[0-5][0-9]:))?([0-9]+):([0-5][0-9])"
_DATE = quote("[0-9]{4}-[0-9]{2}-[0-9]{2}")


def parse_iso_duration(text: str) -> str:
    """Parse an ISO duration such as `PT5M3S` into seconds."""
    return _parse_seconds(text, _ISO)


def parse_duration(text: str) -> str:
    """Parse an `H:MM:SS`, `M:SS` or ISO duration into seconds.

    Ignores surrounding whitespace. Returns null if the result overflows a 32-bit integer.
    """
    clock, iso = (
        _parse_seconds(text, f"{SPACE}*+{pattern}{SPACE}*+")
        for pattern in (_CLOCK, _ISO)
    )
    return f"try_cast(coalesce({clock}, {iso}) AS int)"


def format_duration(seconds: str) -> str:
    """Format seconds as `HH:MM:SS`, using more than two digits for the hours if needed."""
    components = f"{seconds} div 3600, {seconds} div 60 % 60, {seconds} % 60"
    return f"if({seconds} IS NULL, NULL, format_string('%02d:%02d:%02d', {components}))"


def extract_first_date(text: str) -> str:
    """Parse the first `YYYY-MM-DD` in the text as written, or return null if it is not valid."""
    date_text = f"regexp_extract({text}, {_DATE}, 0)"
    return f"if({date_text} >= '0001', try_cast({date_text} AS date), NULL)"


def utc_day(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"date_from_unix_date(cast(floor(unix_seconds({timestamp}) / 86400) AS int))"


def utc_hour(timestamp: str) -> str:
    """Truncate a timestamp to the start of its UTC hour."""
    return f"timestamp_seconds(floor(unix_seconds({timestamp}) / 3600) * 3600)"


def _parse_seconds(text: str, duration_pattern: str) -> str:
    pattern = quote(rf"^{duration_pattern}\z")
    hours, minutes, seconds = (
        f"try_cast('0' || regexp_extract({text}, {pattern}, {n}) AS bigint)"
        for n in (1, 2, 3)
    )
    total = f"try_add(try_multiply(try_add(try_multiply({hours}, 60), {minutes}), 60), {seconds})"
    return f"if({text} RLIKE {pattern}, {total}, NULL)"
