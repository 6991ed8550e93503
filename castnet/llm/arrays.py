"""NumPy and Arrow helpers for use inside Spark tasks."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
# `LOW_BYTE_MASKS[n]` keeps the first n bytes of a little-endian 64-bit integer.
LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of `window_size` hashes, indexed by start position."""
    num_windows = max(0, len(hashes) - window_size + 1)
    combined = hashes[:num_windows].copy()
    for shift in range(1, window_size):
        combined *= GOLDEN_GAMMA
        combined += hashes[shift : shift + num_windows]
    return mix64(combined)


def eight_byte_view(data: bytes) -> np.ndarray:
    """View the eight bytes at each offset of `data` as a little-endian integer."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive group, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ragged_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group id and index within its group, given consecutive group sizes."""
    group_ids = np.repeat(np.arange(len(sizes)), sizes)
    return group_ids, np.arange(len(group_ids)) - sizes_to_offsets(sizes)[group_ids]


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows in parallel arrays that differ from the previous row."""
    mask = np.arange(len(columns[0])) == 0
    for column in columns:
        mask[1:] |= column[1:] != column[:-1]
    return mask


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Several times faster than `np.unique` for hashes."""
    sorted_values = np.sort(values)
    return sorted_values[is_run_start(sorted_values)]


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in order of appearance, and each value's index into them."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the total count for each."""
    order = np.argsort(keys)
    run_starts = np.flatnonzero(is_run_start(keys[order]))
    return keys[order[run_starts]], np.add.reduceat(
        counts[order], run_starts, dtype=np.int64
    )


def look_up(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray, default=0
) -> np.ndarray:
    """Return the value for each query key, or `default` if missing. `keys` must be unique."""
    indices = (
        pc.index_in(pa.array(query_keys), pa.array(keys))
        .fill_null(len(keys))
        .to_numpy()
    )
    return np.append(values, np.array(default, values.dtype))[indices]


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array, reinterpreting uint64 as int64 as Spark has no unsigned types."""
    if isinstance(values, np.ndarray) and values.dtype == np.uint64:
        values = values.view(np.int64)
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def chunk_by_size(
    items: Sequence[Sequence], target_size: int = 1 << 19
) -> Iterator[Sequence]:
    """Split `items` into chunks with a total length near `target_size`, to bound memory usage."""
    start = chunk_size = 0
    for end, item in enumerate(items, 1):
        chunk_size += len(item) + 1
        if chunk_size >= target_size or end == len(items):
            yield items[start:end]
            start, chunk_size = end, 0
