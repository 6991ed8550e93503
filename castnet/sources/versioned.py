"""A versioned Parquet table with atomic batch commits, for upserts and streaming sinks."""

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from castnet.operators.reduce import latest
from castnet.operators.skew import prefilter_by_keys
from castnet.sources.files import HadoopFileSystem

# At this version interval, compact the table into a snapshot if the accumulated deltas reach this
# fraction of the base size. This keeps compaction cost proportional to the volume of changes.
SNAPSHOT_INTERVAL = 16
SNAPSHOT_THRESHOLD_RATIO = 0.25

_SUCCESS_MARKER_PATTERN = re.compile(r"(.*/(changes|snapshot)-(\d+)-\w+)/_SUCCESS")


class VersionedTable:
    """A table with one directory per version, committed once Spark writes its `_SUCCESS` marker.

    Partial writes are never visible and commits are idempotent. With `keys`, rows are upserted:
    each version stores only a delta, and periodic full snapshots limit read amplification.
    Without keys, the table is append-only. Concurrent writers are not supported. Reads skip
    directories older than the last snapshot, but those directories are never deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.keys = list(keys)
        self._files = HadoopFileSystem(spark, path)
        self._written: dict[int, tuple[str, str]] = {}

    def next_version(self) -> int:
        """Return the lowest version that `commit` would accept."""
        return max(self._folders(), default=-1) + 1

    def read(
        self, before: int | None = None, keys_df: DataFrame | None = None
    ) -> DataFrame:
        """Read the current table state, or its state prior to version `before`.

        `keys_df` prefilters by key to avoid most of the shuffle; a few false positives may remain.
        """
        return self._current(before, keys_df).drop("_version", "_deleted")

    def commit(self, changes: DataFrame, version: int, deleted: str = "false") -> None:
        """Commit one row per changed key as `version`; rows matching `deleted` are tombstones."""
        version_dirs = self._folders()
        if version <= max(version_dirs, default=-1):
            return
        df = changes.selectExpr(
            *self.schema.names, f"{version}L AS _version", f"{deleted} AS _deleted"
        )
        is_snapshot = self.keys and self._is_worth_rewriting(self._needed(version_dirs))
        if is_snapshot:
            df = self._resolve(self._scan(self._needed(version_dirs)).unionByName(df))
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        kind = "snapshot" if is_snapshot else "changes"
        version_dir = f"{self.path}/{kind}-{version:010d}-{uuid.uuid4().hex}"
        writer.parquet(version_dir)
        self._written = {**version_dirs, version: (kind, version_dir)}

    def _is_worth_rewriting(self, paths: list[str]) -> bool:
        if not paths or len(paths) % SNAPSHOT_INTERVAL:
            return False
        base_size, *delta_sizes = map(self._files.size, paths)
        return sum(delta_sizes) >= SNAPSHOT_THRESHOLD_RATIO * base_size

    def _current(self, before: int | None, keys_df: DataFrame | None) -> DataFrame:
        version_dirs = {
            v: d for v, d in self._folders().items() if before is None or v < before
        }
        paths = self._needed(version_dirs)
        df = self._scan(paths)
        if keys_df is not None and paths:
            df = prefilter_by_keys(
                df, ", ".join(self.keys), keys_df, ", ".join(self.keys)
            )
        return (
            self._resolve(df)
            if self.keys and len(paths) > 1
            else df.filter("NOT _deleted")
        )

    def _resolve(self, df: DataFrame) -> DataFrame:
        return (
            latest(df, self.keys, ["_version"])
            .filter("NOT _deleted")
            .select(*df.columns)
        )

    def _scan(self, paths: list[str]) -> DataFrame:
        schema = (
            StructType([*self.schema])
            .add("_version", "long")
            .add("_deleted", "boolean")
        )
        return self.spark.read.schema(schema).parquet(*paths)

    def _folders(self) -> dict[int, tuple[str, str]]:
        """Map each version to its kind and path. Cached after a commit, assuming a single writer."""
        if self._written:
            return self._written
        markers = map(
            _SUCCESS_MARKER_PATTERN.fullmatch,
            self._files.matching(f"{self.path}/*/_SUCCESS"),
        )
        return {int(marker[3]): (marker[2], marker[1]) for marker in markers if marker}

    @staticmethod
    def _needed(version_dirs: dict[int, tuple[str, str]]) -> list[str]:
        start = max(
            (v for v, (kind, _) in version_dirs.items() if kind == "snapshot"),
            default=-1,
        )
        return [
            path
            for version, (_, path) in sorted(version_dirs.items())
            if version >= start
        ]
