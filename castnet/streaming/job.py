"""Helpers for starting streaming jobs and reading their output."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from castnet.sources.outputs import OutputFolder
from castnet.sources.versioned import VersionedTable


@dataclass(frozen=True)
class StreamJob:
    """A streaming job's configured writers and a function that reads its current result.

    Checkpoints are stored in the output folder, so a job given the same folder resumes from them.
    """

    writers: Sequence[DataStreamWriter]
    result: Callable[[], DataFrame]

    def start(self, **trigger) -> list[StreamingQuery]:
        """Start all queries with a trigger such as `processingTime="1 minute"`."""
        return [writer.trigger(**trigger).start() for writer in self.writers]

    def drain(self) -> DataFrame:
        """Process all available files, stop the queries, and return the result."""
        queries = self.start(availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        return self.result()


def build_checkpointed_writer(
    stream: DataFrame, output: OutputFolder, name: str
) -> DataStreamWriter:
    """Build a stream writer that stores its checkpoint alongside the table `name`."""
    return stream.writeStream.option(
        "checkpointLocation", output.path(f"_progress/{name}")
    )


def append_to(stream: DataFrame, output: OutputFolder, name: str) -> StreamJob:
    """Append a stream to a Parquet table with exactly-once semantics."""
    path = output.path(name)
    writer = (
        build_checkpointed_writer(stream, output, name)
        .format("parquet")
        .option("path", path)
    )
    return StreamJob(
        [writer], lambda: output.spark.read.schema(stream.schema).parquet(path)
    )


def upsert_into(
    aggregate: DataFrame,
    keys: Sequence[str],
    output: OutputFolder,
    name: str,
    gone: str = "false",
) -> StreamJob:
    """Upsert a streaming aggregate into a table, deleting rows that match the `gone` predicate.

    Each micro-batch writes only the rows it changes.
    """
    table = VersionedTable(output.spark, output.path(name), aggregate.schema, keys)
    writer = build_checkpointed_writer(aggregate, output, name).outputMode("update")
    return StreamJob(
        [writer.foreachBatch(_make_batch_committer(table, gone))], table.read
    )


def _make_batch_committer(
    table: VersionedTable, gone: str
) -> Callable[[DataFrame, int], None]:
    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id >= table.next_version():
            table.commit(batch, batch_id, gone)
        else:
            # Already committed, but state is only saved if the replayed batch is evaluated.
            batch.write.save(format="noop", mode="append")

    return commit_batch
