"""Incremental daily loads of video pages and graph changes, with backfill and restart support."""

from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from castnet.functions import text, times, urls
from castnet.operators import changes
from castnet.operators.catalog import union_graph_elements
from castnet.operators.clean import filter_incomplete
from castnet.operators.details import DETAIL_FIELDS, extract_video_details
from castnet.operators.ordered import OrderedGroups
from castnet.operators.pages import daily_captures
from castnet.operators.reduce import summarize, union_all
from castnet.site import DEFAULT_SITE, SiteProfile
from castnet.sources.outputs import OutputFolder, run_concurrently
from castnet.sources.scratch import checkpoint
from castnet.sources.tables import read_captures, read_table
from castnet.sources.versioned import VersionedTable

LEDGER_SCHEMA = """
    load_day date, fetches bigint, failed bigint, superseded bigint, loaded_records bigint,
    quarantined bigint, cast_rows bigint"""

_LOAD_DAY_EXPR = f"{times.utc_day('fetched_at')} AS load_day"


def daily_catalog_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    first_day: str | None = None,
    last_day: str | None = None,
    reload: bool = False,
    days_per_step: int = 31,
    site: SiteProfile = DEFAULT_SITE,
) -> DataFrame:
    """Load each UTC day's video pages into validated video and cast tables, and return metrics.

    Writes `daily_videos`, `daily_cast` and `daily_quarantine`, partitioned by day, and tracks
    completed days in `finished_days`. `first_day` and `last_day` (YYYY-MM-DD) default to the full
    log. Completed days are skipped unless they have late-arriving captures or `reload` is set, so
    an interrupted run can resume. Each batch loads `days_per_step` days in one scan.
    """
    output = OutputFolder(spark, output_dir)
    ledger = VersionedTable(
        spark, output.path("finished_days"), LEDGER_SCHEMA, ["load_day"]
    )
    first, last = (day and date.fromisoformat(day) for day in (first_day, last_day))
    captures = read_table(spark, data_dir, "captures").filter(
        _date_range_predicate("fetched_at", first, last)
    )
    fetch_counts = checkpoint(_count_fetches(captures, site))

    completed_days = ledger.read().selectExpr("load_day", "fetches AS fetches_loaded")
    days = fetch_counts.join(completed_days, "load_day", "left")
    pending = days.filter(f"{reload} OR fetches IS DISTINCT FROM fetches_loaded")
    # Safe to collect: one row per calendar day.
    pending = sorted(
        pending.selectExpr(
            "load_day", "fetches_loaded IS NOT NULL AS was_finished"
        ).collect()
    )

    for start in range(0, len(pending), days_per_step):
        batch = pending[start : start + days_per_step]
        batch_days = [row.load_day for row in batch]
        batch_counts = fetch_counts.filter(
            f"load_day IN ({_format_date_literals(batch_days)})"
        )
        records = checkpoint(
            _extract_daily_records(read_captures(spark, data_dir), batch_days, site)
        )
        report = _build_load_report(batch_counts, records)
        if any(row.was_finished for row in batch):
            ledger.commit(report, ledger.next_version(), deleted="true")
        _write_days(output, records, batch_days)
        ledger.commit(report, ledger.next_version())
    return ledger.read().join(fetch_counts, "load_day", "left_semi")


def daily_graph_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    first_day: str | None = None,
    last_day: str | None = None,
    reload: bool = False,
    days_per_step: int = 366,
) -> DataFrame:
    """Write each UTC day's added, updated and removed vertices and edges for a graph database.

    Writes `changed_vertices` and `changed_edges`, partitioned by day, and tracks completed days in
    `finished_graph_days`. A completed day is skipped unless `reload` is set or it or an earlier
    day has late-arriving records. Returns the stored changes for the requested date range.
    """
    output = OutputFolder(spark, output_dir)
    ledger_path = output.path("finished_graph_days")
    ledger = VersionedTable(
        spark, ledger_path, "load_day date, records bigint", ["load_day"]
    )
    first, last = (day and date.fromisoformat(day) for day in (first_day, last_day))
    date_filter = (
        f"load_day BETWEEN DATE'{first or date.min}' AND DATE'{last or date.max}'"
    )
    logs = [
        read_table(spark, data_dir, name).filter(
            _date_range_predicate("scraped_at", None, last)
        )
        for name in ("performer_records", "video_records")
    ]
    cumulative_counts = checkpoint(_count_cumulative_records(logs).filter(date_filter))
    completed_days = ledger.read().selectExpr("load_day", "records AS records_loaded")
    days = cumulative_counts.join(completed_days, "load_day", "left")
    # Safe to collect: one row per calendar day.
    pending = sorted(
        days.filter(f"{reload} OR records IS DISTINCT FROM records_loaded").collect()
    )

    tables = {
        f"changed_{name}": table
        for name, table in changes.compute_graph_changes(*logs).items()
    }
    for start in range(0, len(pending), days_per_step):
        batch = pending[start : start + days_per_step]
        batch_days = [row.load_day for row in batch]
        report = cumulative_counts.filter(
            f"load_day IN ({_format_date_literals(batch_days)})"
        )
        if any(row.records_loaded for row in batch):
            ledger.commit(report, ledger.next_version(), deleted="true")
        for name, table in tables.items():
            batch_changes = table.filter(
                f"load_day IN ({_format_date_literals(batch_days)})"
            )
            output.replace_partitions(name, batch_changes, "load_day", batch_days)
        ledger.commit(report, ledger.next_version())

    vertices, edges = (
        output.read(name, table.schema) for name, table in tables.items()
    )
    return union_graph_elements(vertices, edges, "load_day", "change_type").filter(
        date_filter
    )


def _count_cumulative_records(logs: Sequence[DataFrame]) -> DataFrame:
    records = union_all(
        [log.selectExpr("record_id", changes.LOAD_DAY_EXPR).distinct() for log in logs]
    )
    daily_counts = OrderedGroups.of(
        summarize(records, ["load_day"], n="count(*)"), [], ["load_day"]
    )
    return daily_counts.running("records", "sum", "n").rows().drop("n")


def _count_fetches(captures: DataFrame, site: SiteProfile) -> DataFrame:
    videos = captures.filter(urls.has_kind("url", site, "video"))
    fetches = videos.selectExpr(
        "page_id", _LOAD_DAY_EXPR, "html IS NULL AS has_failed"
    ).distinct()
    return summarize(
        fetches, ["load_day"], fetches="count(*)", failed="count_if(has_failed)"
    )


def _extract_daily_records(
    captures: DataFrame, days: Sequence[date], site: SiteProfile
) -> DataFrame:
    date_filter = f"{times.utc_day('fetched_at')} IN ({_format_date_literals(days)})"
    batch_captures = captures.filter(
        f"{_date_range_predicate('fetched_at', min(days), max(days))} AND {date_filter}"
    )
    return extract_video_details(batch_captures, site, daily_captures).selectExpr(
        _LOAD_DAY_EXPR,
        "page_id",
        "page_url",
        "fetched_at",
        "status = 'ok' AS is_valid",
        *DETAIL_FIELDS,
        f"{text.cast_slugs('performers')} AS members",
    )


def _write_days(output: OutputFolder, records: DataFrame, days: Sequence[date]) -> None:
    valid = records.filter("is_valid")
    tables = {
        "daily_videos": valid,
        "daily_cast": valid.selectExpr(
            "load_day", "page_id", "url", "explode(members) AS slug"
        ),
        "daily_quarantine": filter_incomplete(records, DETAIL_FIELDS),
    }
    writes = [
        partial(
            output.replace_partitions,
            name,
            table.drop("is_valid", "members"),
            "load_day",
            days,
        )
        for name, table in tables.items()
    ]
    run_concurrently(output.spark, *writes)


def _build_load_report(fetches: DataFrame, records: DataFrame) -> DataFrame:
    record_counts = summarize(
        records,
        ["load_day"],
        loaded_records="count_if(is_valid)",
        quarantined="count_if(NOT is_valid)",
        cast_rows="sum(if(is_valid, size(members), 0))",
    )
    metrics = fetches.join(record_counts, "load_day", "left").fillna(0)
    return metrics.selectExpr(
        "*", "fetches - failed - loaded_records - quarantined AS superseded"
    )


def _date_range_predicate(time_col: str, first: date | None, last: date | None) -> str:
    """Build a predicate on the raw timestamp column so pushdown can skip files and row groups."""
    start = f"{time_col} >= TIMESTAMP'{first}T00:00:00Z'" if first else "true"
    end = (
        f"{time_col} < TIMESTAMP'{last + timedelta(days=1)}T00:00:00Z'"
        if last
        else "true"
    )
    return f"{start} AND {end}"


def _format_date_literals(days: Sequence[date]) -> str:
    return ", ".join(f"DATE'{day}'" for day in days)
