"""Exact next-byte counts for any number of contexts.

The counts stay in a partitioned table. Each block of n-grams sends batched requests for its
contexts and receives only their counts. A context's key is a bijective hash of its bytes and
order, so contexts never collide and an unseen context has no counts.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from castnet.llm.arrays import (
    LOW_BYTE_MASKS,
    Batches,
    distinct,
    is_run_start,
    list_array,
    look_up,
    mix64,
    sizes_to_offsets,
    ragged_indices,
    sum_by_key,
)
from castnet.llm.blocks import (
    BLOCKS_PER_BUCKET,
    assign_buckets,
    pack_messages,
    unpack_messages,
)
from castnet.operators.reduce import summarize
from castnet.sources.scratch import stage

COUNTS_PER_BUCKET = 1 << 19
SUFFIXES_PER_SEARCH = 4096
REQUEST_SCHEMA = "bucket int, block int, contexts array<bigint>"

# For each byte, the start and end of the ranges of byte values that share its first 0 to 8 bits.
_WIDTHS = 256 >> np.arange(9)
_STARTS = np.arange(256)[:, None] & -_WIDTHS
_BOUNDS = np.hstack([_STARTS, _STARTS + _WIDTHS])


def count_contexts(grams: DataFrame, orders: Sequence[int]) -> DataFrame:
    """Aggregate `(gram, times)` into a staged `(context, byte, times)` table for all `orders`."""

    def count_by_context(batches: Batches) -> Batches:
        for batch in batches:
            for order, suffixes in _iter_suffixes(
                batch["gram"].to_numpy().view(np.uint64), orders
            ):
                suffixes, counts = sum_by_key(suffixes, batch["times"].to_numpy())
                keys, last_bytes = _split_suffixes(suffixes, order)
                yield pa.record_batch(
                    [keys.view(np.int64), last_bytes, counts], names=names
                )

    names = ["context", "byte", "times"]
    partial_counts = grams.mapInArrow(
        count_by_context, "context bigint, byte bigint, times bigint"
    )
    return stage(summarize(partial_counts, ["context", "byte"], times="sum(times)"))


def choose_bucket_count(counts: DataFrame, n_blocks: int) -> int:
    """Return a bucket count that limits both the count rows and the requests per bucket."""
    return max(counts.count() // COUNTS_PER_BUCKET, n_blocks // BLOCKS_PER_BUCKET) + 1


def build_count_requests(
    grams: np.ndarray, orders: Sequence[int], block: int, buckets: int
) -> pa.Table:
    """Build `REQUEST_SCHEMA` rows for the distinct contexts of a block's n-grams."""
    keys = [
        _split_suffixes(suffixes, order)[0]
        for order, suffixes in _iter_suffixes(grams, orders)
    ]
    contexts = distinct(np.concatenate(keys))
    return pack_messages(
        {"bucket": assign_buckets(contexts, buckets), "block": block}, contexts=contexts
    )


def answer(questions: DataFrame, counts: DataFrame, buckets: int) -> DataFrame:
    """Look up the requested counts and return the messages for each `block`'s `BitCounts`."""
    bucket_expr = (
        f"int(shiftright(shiftrightunsigned(context, 32) * {buckets}, 32)) AS bucket"
    )
    grouped_requests, grouped_counts = (
        df.repartitionById(buckets, "bucket").groupBy("bucket")
        for df in (questions, counts.selectExpr(bucket_expr, "*"))
    )
    schema = "block int, contexts array<bigint>, sizes array<smallint>, followers array<bigint>"
    return grouped_requests.cogroup(grouped_counts).applyInArrow(
        _look_up_bucket_counts, schema
    )


class BitCounts:
    """Match and mismatch counts for each bit of each n-gram's last byte, given its context."""

    def __init__(self, grams: np.ndarray, orders: Sequence[int], responses: pa.Table):
        contexts, sizes, packed_counts = unpack_messages(
            responses, "contexts", "sizes", "followers"
        )
        bases = np.arange(len(contexts)) * 256
        entries = np.repeat(bases, sizes) + (packed_counts & 255)
        prefix_sums = sizes_to_offsets(packed_counts >> 8)
        self._orders, self._tables = orders, {}
        for order, suffixes in _iter_suffixes(grams, orders):
            suffixes = distinct(suffixes)
            keys, last_bytes = _split_suffixes(suffixes, order)
            offsets = look_up(contexts, bases, keys.view(np.int64), -256)
            table = np.empty((2, len(suffixes), 8), np.float32)
            sort_order = np.argsort(offsets)
            for start in range(0, len(sort_order), SUFFIXES_PER_SEARCH):
                batch = sort_order[start : start + SUFFIXES_PER_SEARCH]
                sums = prefix_sums[
                    np.searchsorted(
                        entries, offsets[batch, None] + _BOUNDS[last_bytes[batch]]
                    )
                ]
                matches = sums[:, 9:] - sums[:, :9]
                table[:, batch] = matches[:, 1:], -np.diff(matches)
            self._tables[order] = suffixes, table

    def of(self, grams: np.ndarray) -> Iterator[np.ndarray]:
        """Yield both counts by n-gram and bit, per order. Only n-grams given at init are valid."""
        for order, suffixes in _iter_suffixes(grams, self._orders):
            known_suffixes, table = self._tables[order]
            yield table.take(np.searchsorted(known_suffixes, suffixes), axis=1)


def _iter_suffixes(
    grams: np.ndarray, orders: Sequence[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each order with the n-grams truncated to their last `order + 1` bytes."""
    for order in orders:
        yield order, grams >> np.uint64(8 * (max(orders) - order))


def _split_suffixes(suffixes: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Split each suffix into its context key and its last byte."""
    keys = mix64((suffixes & LOW_BYTE_MASKS[order]) << 8 | np.uint64(order))
    return keys, (suffixes >> np.uint64(8 * order)).view(np.int64)


def _look_up_bucket_counts(questions: pa.Table, counts: pa.Table) -> pa.Table:
    """Return `sizes` `followers` entries per context, in byte order, as `256 * times + byte`."""
    counts = counts.sort_by([("context", "ascending"), ("byte", "ascending")])
    keys, last_bytes, frequencies = (
        counts[name].to_numpy() for name in ("context", "byte", "times")
    )
    contexts, blocks = unpack_messages(questions, "contexts", "block")
    starts = np.searchsorted(keys, contexts)
    sizes = np.searchsorted(keys, contexts, "right") - starts
    context_indices, positions = ragged_indices(sizes)
    offsets = sizes_to_offsets(sizes)[
        np.append(np.flatnonzero(is_run_start(blocks)), len(blocks))
    ]
    packed_counts = list_array(
        offsets, (256 * frequencies + last_bytes)[starts[context_indices] + positions]
    )
    responses = pack_messages(
        {"block": blocks}, contexts=contexts, sizes=sizes.astype(np.int16)
    )
    return responses.append_column("followers", packed_counts)
