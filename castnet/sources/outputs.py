"""Read and write the tables in a job's output directory."""

import uuid
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from castnet.sources.files import HadoopFileSystem
from castnet.sources.scratch import new_scratch_path

_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Options for a lossless round trip in each format, except that CSV reads empty strings as null.
FORMAT_OPTIONS = {
    "parquet": {},
    "json": {
        "timestampFormat": _TIMESTAMP_FORMAT,
        "timeZone": "UTC",
        "ignoreNullFields": False,
    },
    "text": {"lineSep": "\n"},
    "csv": {
        "header": True,
        "quoteAll": True,
        "escape": '"',
        "multiLine": True,
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "timestampFormat": _TIMESTAMP_FORMAT,
        "timeZone": "UTC",
        # Limit file size because multiline CSV files are not splittable.
        "maxRecordsPerFile": 2_000_000,
    },
}


class OutputFolder:
    """A folder with one subfolder per table. Without a path, it is under `spark.checkpoint.dir`.

    Writing a table again replaces that table only, and not before the new one is complete. What
    was there is kept under `_replaced`, so a mistyped output folder cannot destroy anything.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.root = path or new_scratch_path(spark, "output")
        self._files = HadoopFileSystem(spark, self.root)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(
        self,
        name: str,
        df: DataFrame,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Write a table and read it back with the same schema."""
        options = {"format": file_format, **FORMAT_OPTIONS[file_format]}
        write_path = table_path = self.path(name)
        if self._files.exists(table_path):
            write_path = self.path(f"_drafts/{name}-{uuid.uuid4().hex}")
        df.write.save(write_path, partitionBy=list(partition_by) or None, **options)
        if write_path != table_path:
            self._make_way(name)
            self._files.move(write_path, table_path)
        return self.spark.read.load(table_path, schema=df.schema, **options)

    def read(self, name: str, schema: StructType) -> DataFrame:
        """Read a Parquet table, returning an empty DataFrame if it does not exist yet."""
        paths = [self.path(name)] if self._files.exists(self.path(name)) else []
        return self.spark.read.schema(schema).parquet(*paths)

    def write_all(
        self, tables: Mapping[str, DataFrame], file_format: str = "parquet"
    ) -> dict[str, DataFrame]:
        """Write independent tables concurrently; see `write`."""
        writes = [
            partial(self.write, name, df, file_format) for name, df in tables.items()
        ]
        return dict(zip(tables, run_concurrently(self.spark, *writes)))

    def replace_partitions(
        self, name: str, df: DataFrame, partition_col: str, values: Sequence
    ) -> None:
        """Overwrite the given partitions of a Parquet table, even those with no rows in `df`."""
        # An append would also commit task output that a killed run left in `_temporary`.
        for subdir in ("_temporary", *(f"{partition_col}={value}" for value in values)):
            self._make_way(f"{name}/{subdir}")
        rebalanced = df.hint("rebalance", partition_col)
        rebalanced.write.parquet(
            self.path(name), mode="append", partitionBy=partition_col
        )

    def _make_way(self, name: str) -> None:
        if self._files.exists(self.path(name)):
            backup_name = f"_replaced/{name}/{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"
            self._files.move(self.path(name), self.path(backup_name))


def run_concurrently(spark: SparkSession, *actions: Callable) -> list:
    """Run independent Spark actions concurrently so none waits on another's straggler tasks."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
