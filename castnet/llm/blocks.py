"""Corpus-wide matching of document hashes, without a Spark row per hash.

Documents are partitioned into blocks of bounded size. Each block sends each of its distinct hashes
once to that hash's bucket, and the bucket replies to the blocks that need a result. All data from
one sender to one receiver is batched into a message, a single row of arrays. The numbers of blocks
and buckets both scale with the corpus, and a hot hash, even one in a third of all documents,
reaches its bucket only once per block.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import expr

from castnet.llm.arrays import is_run_start, list_array
from castnet.operators.ordered import explode_range
from castnet.operators.reduce import summarize
from castnet.operators.skew import MAX_HOT_KEYS
from castnet.sources.scratch import stage

BLOCK_BYTES_SETTING = "spark.castnet.blockBytes"
DEFAULT_BLOCK_BYTES = 4 << 20
BLOCKS_PER_BUCKET = 4
# Per-row overhead, excluding the text.
ROW_BYTES = 64


@dataclass(frozen=True)
class Blocks:
    """Rows with a `row_key` and a binary `text`, partitioned into `count` blocks.

    Spark shuffles the texts only once per query, however many times it maps over the blocks.
    """

    rows: DataFrame
    count: int

    @classmethod
    def deal(cls, df: DataFrame) -> "Blocks":
        """Scan the input to measure text sizes and choose the number of blocks.

        Duplicate rows always hash to the same block. If they would overflow it, they are collapsed
        into one row with their count in `repeats`; see `expand_repeats`.
        """
        block_bytes = int(
            df.sparkSession.conf.get(BLOCK_BYTES_SETTING, str(DEFAULT_BLOCK_BYTES))
        )
        sizes = df.selectExpr(
            "xxhash64(row_key) AS key", f"length(text) + {ROW_BYTES}L AS size"
        )
        sizes = stage(summarize(sizes, ["key", "size"], times="count(*)"))
        hot_keys = sizes.filter(f"size * (times - 1) > {block_bytes}").orderBy(
            expr("-size * times")
        )
        is_hot_key = expr("xxhash64(row_key)").isin(
            [row.key for row in hot_keys.take(MAX_HOT_KEYS)]
        )
        deduplicated = summarize(df.filter(is_hot_key), df.columns, repeats="count(*)")
        df = df.filter(~is_hot_key).selectExpr("*", "1L AS repeats").union(deduplicated)
        total_bytes = sizes.selectExpr("coalesce(sum(size * times), 0)").first()[0]
        return cls(df, total_bytes // block_bytes + 1)

    @property
    def buckets(self) -> int:
        return self.count // BLOCKS_PER_BUCKET + 1

    def address(self, df: DataFrame) -> DataFrame:
        """Add `block` by hashing `row_key`. Duplicate texts differ in id, so they cause no skew."""
        return df.selectExpr(
            "*", f"int(pmod(xxhash64(row_key), {self.count})) AS block"
        )

    def map(
        self, func: Callable, schema: str, side_input: DataFrame | None = None
    ) -> DataFrame:
        """Apply `func` to each block's rows and any cogrouped `side_input`, as Arrow tables."""
        blocks = _group_round_robin(self.address(self.rows), "block", self.count)
        if side_input is None:
            return blocks.applyInArrow(lambda rows: func(rows), schema)
        cogrouped = blocks.cogroup(_group_round_robin(side_input, "block", self.count))
        return cogrouped.applyInArrow(
            lambda rows, side_rows: func(rows, side_rows), schema
        )

    def by_bucket(self, func: Callable, schema: str, messages: DataFrame) -> DataFrame:
        """Apply `func` to the messages sent to each `bucket`, as an Arrow table."""
        buckets = _group_round_robin(messages, "bucket", self.buckets)
        return buckets.applyInArrow(lambda parcels: func(parcels), schema)

    def add_up(self, messages: DataFrame, at_least: int) -> DataFrame:
        """Reply to `(bucket, block, keys, counts)` messages with each key's total over all blocks.

        Keys whose total is below `at_least` are omitted.
        """
        key_type = messages.schema["keys"].dataType.simpleString()
        schema = f"bucket int, block int, keys {key_type}, totals array<bigint>"
        return self.by_bucket(partial(_sum_bucket_counts, at_least), schema, messages)


def expand_repeats(df: DataFrame) -> DataFrame:
    """Replicate each row `repeats` times."""
    return explode_range(df, "1", "repeats", "repeat").drop("repeats", "repeat")


def assign_buckets(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Bucket each hash by its upper 32 bits. Sorted hashes yield sorted bucket ids."""
    return ((hashes >> 32) * np.uint64(num_buckets) >> 32).view(np.int64)


def pack_messages(
    headers: dict[str, np.ndarray | int], **payload: np.ndarray
) -> pa.Table:
    """Build one message per run of entries with equal `headers`, with `payload` as list columns."""
    size = len(next(iter(payload.values())))
    headers = {name: np.broadcast_to(values, size) for name, values in headers.items()}
    run_starts = np.flatnonzero(is_run_start(*headers.values()))
    list_columns = {
        name: list_array(np.append(run_starts, size), values)
        for name, values in payload.items()
    }
    return pa.table(
        {name: np.int32(values[run_starts]) for name, values in headers.items()}
        | list_columns
    )


def unpack_messages(parcels: pa.Table, *names: str) -> list[np.ndarray]:
    """Flatten the named columns to one value per entry. The first must be a list column."""
    sizes = pc.list_value_length(parcels[names[0]]).to_numpy()
    return [
        (
            pc.list_flatten(column).to_numpy()
            if pa.types.is_list(column.type)
            else np.repeat(column.to_numpy(), sizes)
        )
        for column in parcels.select(names).columns
    ]


def _group_round_robin(df: DataFrame, key: str, num_groups: int) -> GroupedData:
    """Distribute numbered groups evenly across tasks. Hash partitioning so few would be skewed."""
    groups_per_task = max(
        1, num_groups // int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    return df.repartitionById(-(-num_groups // groups_per_task), key).groupBy(key)


def _sum_bucket_counts(at_least: int, parcels: pa.Table) -> pa.Table:
    keys, counts, blocks = unpack_messages(parcels, "keys", "counts", "block")
    order = np.argsort(keys)
    run_starts = np.flatnonzero(is_run_start(keys[order]))
    sums = np.add.reduceat(counts[order], run_starts, dtype=np.int64)
    totals = np.empty(len(keys), np.int64)
    totals[order] = np.repeat(sums, np.diff(run_starts, append=len(keys)))
    meets_threshold = totals >= at_least
    headers = {"bucket": parcels["bucket"][0].as_py(), "block": blocks[meets_threshold]}
    return pack_messages(
        headers, keys=keys[meets_threshold], totals=totals[meets_threshold]
    )
