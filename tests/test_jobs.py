"""Test each deterministic job against an independent reference implementation."""

from pathlib import Path

import duckdb
import pytest

from castnet.cli import JOBS
from castnet.plans.sql import load_statement, list_statement_names
from castnet.sources.tables import SCHEMAS
from tests.naive import pages
from tests.support import assert_rows_equal


def run_sql(data_dir, statement_name):
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table_name in SCHEMAS:
            table_path = Path(data_dir, f"{table_name}.parquet")
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            conn.execute(f"CREATE VIEW {table_name} AS SELECT * FROM '{file_pattern}'")
        result = conn.sql(load_statement(statement_name))
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


@pytest.mark.parametrize("job", list_statement_names())
def test_job_matches_reference_sql(spark, data_dir, job):
    assert_rows_equal(JOBS[job](spark, data_dir), run_sql(data_dir, job))


@pytest.mark.parametrize("job", pages.JOBS)
def test_page_job_matches_reference_parser(spark, data_dir, job):
    assert_rows_equal(JOBS[job](spark, data_dir), getattr(pages.crawl(data_dir), job)())


def test_streaming_edges_match_batch_sql(spark, data_dir):
    edges_df = JOBS["stream_coappearance_edges"](spark, data_dir)
    assert_rows_equal(edges_df, run_sql(data_dir, "coappearance_edges"))
