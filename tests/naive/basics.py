"""Helpers for reading tables as lists of dicts and normalizing catalogue fields."""

import re
from collections import defaultdict
from datetime import date
from functools import cache

import pyarrow.parquet as pq

BASE_URL = "https://catalog.example"
WHITESPACE = "".join(
    c for c in map(chr, range(0x3001)) if c.isspace() and c not in "\x1c\x1d\x1e\x1f"
)


@cache
def table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return dict(groups)


def latest_by_key(rows, key, *order_by):
    return {
        row[key]: row
        for row in sorted(rows, key=lambda row: [row[name] for name in order_by])
    }


def read_current_videos(data_dir):
    records = (
        row for row in table(data_dir, "video_records") if row["url"] is not None
    )
    return latest_by_key(records, "url", "scraped_at", "record_id")


def slugify_cast(names):
    slugs = (
        re.sub(r"[\W_]+", "-", name.lower()).strip("-") for name in names or () if name
    )
    return set(slugs) - {""}


def normalize_labels(values):
    return {value.strip(WHITESPACE).lower() for value in values or () if value} - {""}


def first_non_null(values):
    return next((value for value in values if value is not None), None)


def parse_integer(text, bits=64):
    text = (text or "").strip(WHITESPACE)
    if re.fullmatch("[+-]?[0-9]+", text) and -(2 ** (bits - 1)) <= int(text) < 2 ** (
        bits - 1
    ):
        return int(text)
    return None


def parse_upload_day(text):
    date_match = re.search("[0-9]{4}-[0-9]{2}-[0-9]{2}", text or "")
    try:
        return date_match and date.fromisoformat(date_match[0])
    except ValueError:
        return None
