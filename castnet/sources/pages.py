"""Readers for directories of captured pages in common crawler output formats."""

from pyspark.sql import DataFrame, SparkSession

from castnet.functions import payloads
from castnet.functions.literals import evaluate_once
from castnet.sources.tables import SCHEMAS

_CAPTURE_COLUMNS = ("page_id", "url", "fetched_at", "html")
_HAS_REQUIRED_FIELDS = (
    "page_id IS NOT NULL AND url IS NOT NULL AND fetched_at IS NOT NULL"
)


def scan_pages(
    spark: SparkSession, path: str, file_format: str = "json"
) -> tuple[DataFrame, DataFrame]:
    """Read a directory of pages and return `(captures, corrupt records)`.

    `json` holds one capture per line and `parquet` one per row. `html` holds one per file, named
    by its percent-encoded URL plus `.html`, with its modification time as the fetch time. Records
    that are malformed or lack an id, URL or timestamp are returned as corrupt, with their text.
    """
    readers = {
        "json": _read_json_lines,
        "parquet": _read_parquet_rows,
        "html": _read_html_files,
    }
    if file_format not in readers:
        raise ValueError(
            f"Unknown page format {file_format!r}; use one of {sorted(readers)}"
        )
    entries = readers[file_format](spark, path)
    return (
        entries.filter("damaged_text IS NULL").select(*_CAPTURE_COLUMNS),
        entries.filter("damaged_text IS NOT NULL").select(
            "source_file", "damaged_text"
        ),
    )


def _read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    lines = spark.read.text(path).filter("trim(value) != ''")
    parse_expr = payloads.parse_json_values("value", SCHEMAS["captures"])
    entries = lines.selectExpr(
        "_metadata.file_path AS source_file",
        "value",
        f"{evaluate_once(parse_expr)} AS parsed",
    )
    fields = (
        f"{payloads.extract_single_object('parsed')}.{name} AS {name}"
        for name in _CAPTURE_COLUMNS
    )
    return entries.selectExpr(
        "*", *fields, f"if({_HAS_REQUIRED_FIELDS}, NULL, value) AS damaged_text"
    )


def _read_parquet_rows(spark: SparkSession, path: str) -> DataFrame:
    df = spark.read.schema(SCHEMAS["captures"]).parquet(path)
    return df.selectExpr(
        *_CAPTURE_COLUMNS,
        "_metadata.file_path AS source_file",
        f"if({_HAS_REQUIRED_FIELDS}, NULL, to_json(struct({', '.join(_CAPTURE_COLUMNS)}))) AS damaged_text",
    )


def _read_html_files(spark: SparkSession, path: str) -> DataFrame:
    files = spark.read.text(
        path, wholetext=True, pathGlobFilter="*.html", recursiveFileLookup=True
    )
    # Spark reports the file name as part of a URI, so it is percent-encoded twice.
    name_expr = "url_decode(replace(_metadata.file_name, '+', '%2B'))"
    pages = files.selectExpr(
        "_metadata.file_path AS source_file",
        f"try_url_decode(left({name_expr}, length({name_expr}) - length('.html'))) AS url",
        "_metadata.file_modification_time AS fetched_at",
        "value AS html",
    )
    return pages.selectExpr(
        "*",
        "xxhash64(url, fetched_at) AS page_id",
        "if(url IS NOT NULL AND is_valid_utf8(html), NULL, make_valid_utf8(html)) AS damaged_text",
    )
