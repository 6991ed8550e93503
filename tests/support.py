"""Helpers for building small tables and comparing results."""

import math
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from castnet.sources.tables import SCHEMAS


def make_timestamp(hours: float = 0) -> datetime:
    """Return the timestamp the given number of hours after 2024-12-01 00:00 UTC."""
    return datetime(2024, 12, 1, tzinfo=UTC) + timedelta(hours=hours)


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )


def make_input_df(spark, table_name: str, rows: list[dict]):
    """Create a DataFrame with an input table's schema. Omitted columns are null."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def add_file(data_dir, table_name: str, rows: list[dict]) -> str:
    """Append rows to an input table as a new Parquet file and return the data directory."""
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )
    return str(data_dir)


def collect_rows(df) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df, *columns: str) -> list[tuple]:
    """Collect rows as a sorted list of tuples, optionally selecting only the given columns."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        (tuple(row.values()) for row in collect_rows(selected_df)), key=_sort_key
    )


def assert_rows_equal(df, expected) -> None:
    """Assert that rows match, ignoring order. Each expected dict must have all of df's columns."""
    expected_rows = sorted(
        (tuple(row[name] for name in df.columns) for row in expected), key=_sort_key
    )
    actual_rows = collect_sorted_tuples(df)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_equal, actual_row, expected_row)
        ), f"found {actual_row}, wanted {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"unmatched: {(actual_rows[len(expected_rows) :] + expected_rows[len(actual_rows) :])[:3]}"


def _sort_key(value):
    if isinstance(value, (tuple, list)):
        return 1, [_sort_key(element) for element in value]
    return (0, 0) if value is None else (1, value)


def _equal(a, b) -> bool:
    if isinstance(a, float) and b is not None:
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b
