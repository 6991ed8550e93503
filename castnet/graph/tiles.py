"""Tiled message passing for thousands of values per performer, without a shuffle row per edge.

The values form a matrix with one row per performer, partitioned into tiles of bounded size: a
`block` of rows by a `strip` of columns. Each tile sends one compressed message to each block,
containing its updated rows that have a neighbour there. Rows are expanded to individual edges only
on the receiving side.

Byte rows converge as their maxima propagate. Tiles and messages store them deduplicated and
sorted, so that similar rows compress together.
"""

import math
import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from castnet.graph.network import Network, symmetrize_edges
from castnet.operators.ordered import number_rows
from castnet.operators.reduce import union_all
from castnet.sources.scratch import Relay, release_shuffles, stage

# Pickle this module by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# These limit an unpacked tile to about 100 MB.
STRIP_BYTES = 512
MAX_BLOCK_ROWS = 200_000
MIN_BLOCKS = 4
# Number of rows aggregated at a time, small enough to stay in the CPU cache.
ROWS_PER_BATCH = 512
# Below this matrix size, releasing shuffle files is not worth a garbage collection per step.
MIN_BYTES_TO_RELEASE = 1 << 28
# Rows differ most for only a few hops. The strips of a large matrix therefore start propagating
# in this many waves, staggered by one step, so their peak disk usage does not coincide.
WAVES = 8

# A subset of a tile's rows, serialised as `array<binary>`. Omitted rows are zero.
PackedTile = list[bytes]
# Per message: each local row's neighbour count in it, those neighbours' indices, and the payload.
Inbox = list[tuple[np.ndarray, np.ndarray, PackedTile]]


class Tiling:
    """A network's performers, partitioned into blocks. Use as a context manager.

    `places` is `(slug, block, row)`. Edges are cached once, colocated with each tile of their block.
    """

    def __init__(self, network: Network, num_columns: int, dtype: type):
        self.size = network.performers.count()
        self.dtype = dtype
        self.width = STRIP_BYTES // np.dtype(dtype).itemsize
        num_blocks = max(MIN_BLOCKS, math.ceil(self.size / MAX_BLOCK_ROWS))
        num_strips = max(1, math.ceil(num_columns / self.width))
        self.shape = math.ceil(self.size / num_blocks), self.width
        self._is_large = self.size * num_strips * STRIP_BYTES >= MIN_BYTES_TO_RELEASE
        self._waves = min(WAVES, num_strips) if self._is_large else 1
        numbered = number_rows(network.performers.select("slug"), [], ["slug"])
        position_exprs = (
            f"int((number - 1) % {num_blocks}) AS block",
            f"int((number - 1) div {num_blocks}) AS row",
        )
        self.places = stage(numbered.selectExpr("slug", *position_exprs))

        edges = network.with_ends(network.ties, self.places)
        arcs = symmetrize_edges(
            edges.selectExpr("at_src AS src", "at_dst AS dst")
        ).selectExpr("src.block", "dst.block AS other", "src.row", "dst.row AS partner")
        routes = arcs.groupBy("block", "other").applyInArrow(
            _build_route, "block int, other int, degrees binary, partners binary"
        )
        # Stage the routes, or the cache would keep the shuffle files of the joins above on disk.
        routes = stage(routes).selectExpr(
            "*", f"explode(sequence(0, {num_strips - 1})) AS strip"
        )
        parallelism = routes.sparkSession.sparkContext.defaultParallelism
        num_partitions = min(
            num_blocks * num_strips,
            max(parallelism, 2 * num_strips * self.size // MAX_BLOCK_ROWS),
        )
        self._routes = routes.repartition(num_partitions, "block", "strip")

    def __enter__(self) -> "Tiling":
        self._release_shuffles()
        # The optimiser only uses a cache's partitioning once the cache is materialised.
        self._routes.persist().count()
        return self

    def __exit__(self, *_) -> None:
        self._routes.unpersist()
        self._release_shuffles()

    def tiles_of(self, entries: DataFrame) -> DataFrame:
        """Build `(block, strip, news)` tiles from sparse matrix entries `(slug, column, value)`."""
        width, dtype = self.width, self.dtype

        def build_tile(key: tuple, entries: pa.Table) -> pa.Table:
            rows, inverse = np.unique(entries["row"].to_numpy(), return_inverse=True)
            matrix = np.zeros((len(rows), width), dtype)
            matrix[inverse, entries["column"].to_numpy() % width] = entries[
                "value"
            ].to_numpy()
            return pa.table(
                {
                    "block": [key[0]],
                    "strip": [key[1]],
                    "news": [pack_tile(matrix, rows)],
                }
            )

        tile_entries = entries.join(self.places, "slug").selectExpr(
            "block", f"int(`column` div {width}) AS strip", "row", "`column`", "value"
        )
        schema = "block int, strip int, news array<binary>"
        return stage(
            tile_entries.groupBy("block", "strip").applyInArrow(build_tile, schema)
        )

    def step(
        self,
        senders: DataFrame,
        reducer: np.ufunc,
        receivers: DataFrame,
        update_state: Callable[[np.ndarray, np.ndarray, np.ndarray], dict],
        fields: str,
    ) -> DataFrame:
        """Send the `news` of the `senders` tiles along all edges and stage the result.

        `update_state` takes the indices of a tile's rows that received messages, those messages
        aggregated by `reducer`, and the tile's full `state` from `receivers`. It returns the output
        `fields` that follow `block` and `strip`.
        """
        shape, dtype = self.shape, self.dtype

        def update_tile(
            state_parts: list[PackedTile], rows: np.ndarray, inbox: Inbox
        ) -> dict:
            state = np.zeros(shape, dtype)
            aggregated = np.zeros((len(rows), shape[1]), dtype)
            for part in state_parts:
                state[_unpack_row_indices(part)] = _unpack_tile(part, shape[1], dtype)
            for counts, sources, payload in inbox:
                _aggregate_messages(
                    aggregated,
                    reducer,
                    counts[rows],
                    sources,
                    _unpack_tile(payload, shape[1], dtype),
                )
            return update_state(rows, aggregated, state)

        return stage(self._exchange(senders, receivers, update_tile, fields))

    def spread_maxima(
        self,
        entries: DataFrame,
        score_rows: Callable[[np.ndarray], np.ndarray],
        max_hops: float,
    ) -> DataFrame:
        """Propagate element-wise maxima of byte rows along edges until convergence or `max_hops`.

        The initial matrix is `tiles_of(entries)`. `score_rows` maps each matrix row to an integer
        that changes whenever the row increases. Returns `(block, strip, hops, gains)`; see
        `gains_in`.
        """
        shape, num_waves = self.shape, self._waves
        fields = "news array<binary>, state array<binary>, gains array<binary>"
        initial_tiles = self.tiles_of(entries).selectExpr(
            "*", "CAST(NULL AS array<binary>) AS state"
        )
        tiles = initial_tiles
        active_strips = []
        gains = []

        def update_tile(
            state_parts: list[PackedTile], rows: np.ndarray, inbox: Inbox
        ) -> dict:
            return _propagate_maxima(shape, state_parts, rows, inbox, score_rows)

        with Relay(entries.sparkSession) as relay:
            while (step := len(gains)) < num_waves or active_strips:
                wave_tiles = initial_tiles.where(
                    f"strip % {num_waves} = {step} AND {max_hops > 0}"
                )
                tiles = union_all(
                    [wave_tiles, tiles.where(tiles["strip"].isin(active_strips))]
                )
                # Each row is stored once: in `news` if it just changed, otherwise in `state`.
                states = tiles.selectExpr(
                    "block", "strip", "stack(2, news, state) AS state"
                )
                tiles = relay.stage(self._exchange(tiles, states, update_tile, fields))
                hops_expr = f"{step + 1} - strip % {num_waves} AS hops"
                step_gains = tiles.selectExpr("block", "strip", hops_expr, "gains")
                gains.append(stage(step_gains.where("gains IS NOT NULL")))
                changed_strips = set(gains[-1].select("strip", "hops").collect())
                active_strips = [
                    strip for strip, hops in changed_strips if hops < max_hops
                ]
        return union_all(gains)

    def _exchange(
        self,
        senders: DataFrame,
        receivers: DataFrame,
        update_tile: Callable[[list[PackedTile], np.ndarray, Inbox], dict],
        fields: str,
    ) -> DataFrame:
        """Compute each tile's `fields` with `update_tile` from its state, target rows and inbox."""
        shape, dtype = self.shape, self.dtype
        message_type = StructType.fromDDL(
            "block int, strip int, other int, news array<binary>"
        )
        result_type = StructType.fromDDL(f"block int, strip int, {fields}")
        message_schema = to_arrow_schema(message_type)
        result_schema = to_arrow_schema(result_type)

        def send(tiles: pa.Table, routes: pa.Table) -> pa.Table:
            messages = []
            for tile in tiles.to_pylist():
                rows = _unpack_row_indices(tile["news"])
                filter_rows = _make_row_filter(tile["news"], shape[1], dtype)
                for route in routes.to_pylist():
                    mask = np.isin(
                        rows, np.flatnonzero(_decompress(route["degrees"], np.int32))
                    )
                    if mask.any():
                        endpoints = {"block": route["other"], "other": tile["block"]}
                        messages.append(tile | endpoints | {"news": filter_rows(mask)})
            return pa.Table.from_pylist(messages, message_schema)

        def receive(key: tuple, incoming: pa.Table, routes: pa.Table) -> pa.Table:
            if not incoming.num_rows:
                return result_schema.empty_table()
            routes_by_block = {route["other"]: route for route in routes.to_pylist()}
            state_parts = []
            inbox = []
            has_messages = np.zeros(shape[0], bool)
            for src_block, payload in zip(
                incoming["other"].to_pylist(), incoming["news"].to_pylist()
            ):
                if src_block is None:
                    state_parts.append(payload)
                else:
                    counts, sources = _arcs_from(
                        _unpack_row_indices(payload),
                        routes_by_block[src_block],
                        shape[0],
                    )
                    inbox.append((counts, sources, payload))
                    has_messages |= counts > 0
            tile = {"block": key[0].as_py(), "strip": key[1].as_py()}
            tile |= update_tile(state_parts, np.flatnonzero(has_messages), inbox)
            return pa.Table.from_pylist([tile], result_schema)

        updates = senders.where("news IS NOT NULL").select("block", "strip", "news")
        messages = self._with_routes(updates, "degrees").applyInArrow(
            send, message_type
        )
        states = receivers.where("state IS NOT NULL").selectExpr(
            "block", "strip", "state AS news"
        )
        incoming = union_all([messages, states])
        self._release_shuffles()
        return self._with_routes(incoming, "degrees", "partners").applyInArrow(
            receive, result_type
        )

    def _release_shuffles(self) -> None:
        if self._is_large:
            release_shuffles(self._routes)

    def _with_routes(self, tiles: DataFrame, *columns: str):
        routes = self._routes.select("block", "strip", "other", *columns)
        return tiles.groupBy("block", "strip").cogroup(routes.groupBy("block", "strip"))


def pack_tile(matrix: np.ndarray, rows: np.ndarray | None = None) -> PackedTile | None:
    """Losslessly compress a tile, or the given `rows` of one. Return None if it is all zero."""
    nonzero_rows = np.flatnonzero(matrix.view(np.uint64).any(axis=1))
    if not len(nonzero_rows):
        return None
    rows = (nonzero_rows if rows is None else rows[nonzero_rows]).astype(np.int32)
    entries = (
        matrix if len(nonzero_rows) == len(matrix) else matrix[nonzero_rows]
    ).ravel()
    if entries.itemsize == 1:
        return _pack_encoded(rows, *_dictionary_encode(entries.reshape(len(rows), -1)))
    is_nonzero = entries != 0
    encoded = pa.array(entries[np.flatnonzero(is_nonzero)]).dictionary_encode()
    parts = (
        rows,
        np.packbits(is_nonzero),
        encoded.dictionary.to_numpy(),
        encoded.indices.to_numpy(),
    )
    return [_compress(part) for part in parts]


def gains_in(gains: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the tile rows that changed in one hop, and their score deltas."""
    return _unpack_row_indices(gains), _decompress(gains[1], np.int64)


def _unpack_row_indices(packed: PackedTile) -> np.ndarray:
    return _decompress(packed[0], np.int32)


def _unpack_tile(packed: PackedTile, width: int, dtype: type) -> np.ndarray:
    if np.dtype(dtype).itemsize == 1:
        codes, values = _unpack_encoded(packed, width)
        return values[codes].view(dtype)
    bitmap, values, codes = map(_decompress, packed[1:], (np.uint8, dtype, np.int32))
    entries = np.zeros(8 * len(bitmap), dtype)
    entries[np.flatnonzero(np.unpackbits(bitmap).view(bool))] = values[codes]
    return entries.reshape(-1, width)


def _make_row_filter(
    packed: PackedTile, width: int, dtype: type
) -> Callable[[np.ndarray], PackedTile]:
    """Return a function that repacks the rows selected by a boolean mask."""
    rows = _unpack_row_indices(packed)
    if np.dtype(dtype).itemsize == 1:
        codes, values = _unpack_encoded(packed, width)
        return lambda mask: _pack_encoded(rows[mask], codes[mask], values)
    matrix = _unpack_tile(packed, width, dtype)
    return lambda mask: pack_tile(matrix[mask], rows[mask])


def _dictionary_encode(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return `codes` and the sorted distinct rows `values`, where `values[codes]` is `matrix`."""
    order = matrix.view(f"V{matrix.shape[1]}").ravel().argsort(kind="stable")
    is_first = np.ones(len(order), bool)
    words = matrix.view(np.uint64)
    for start in range(1, len(order), ROWS_PER_BATCH):
        batch = words.take(order[start - 1 : start + ROWS_PER_BATCH], axis=0)
        is_first[start : start + ROWS_PER_BATCH] = (batch[1:] != batch[:-1]).any(axis=1)
    codes = np.empty(len(order), np.int32)
    codes[order] = np.cumsum(is_first) - 1
    return codes, matrix.take(order[is_first], axis=0)


def _pack_encoded(
    rows: np.ndarray, codes: np.ndarray, values: np.ndarray
) -> PackedTile | None:
    """Pack `rows` holding the bytes `values[codes]`, dropping unused dictionary values."""
    if not len(rows):
        return None
    is_used = np.bincount(codes, minlength=len(values)) > 0
    codes = (np.cumsum(is_used, dtype=np.int32) - 1)[codes]
    values = values if is_used.all() else values.compress(is_used, axis=0)
    return [_compress(part) for part in (rows.astype(np.int32), codes, values.ravel())]


def _unpack_encoded(packed: PackedTile, width: int) -> tuple[np.ndarray, np.ndarray]:
    return _decompress(packed[1], np.int32), _decompress(packed[2], np.uint8).reshape(
        -1, width
    )


def _compress(values: np.ndarray) -> bytes:
    # Byte shuffle: grouping bytes of equal significance improves compression.
    byte_planes = values.view(np.uint8).reshape(-1, values.itemsize).T.ravel()
    return byte_planes.size.to_bytes(8) + pa.compress(
        byte_planes.data, "zstd", asbytes=True
    )


def _decompress(data: bytes, dtype: type) -> np.ndarray:
    byte_planes = pa.decompress(memoryview(data)[8:], int.from_bytes(data[:8]), "zstd")
    byte_planes = np.frombuffer(byte_planes, np.uint8).reshape(
        np.dtype(dtype).itemsize, -1
    )
    return byte_planes.T.ravel().view(dtype)


def _build_route(key: tuple, arcs: pa.Table) -> pa.Table:
    """Encode the edges between two blocks as per-row degrees and concatenated neighbour indices."""
    arcs = arcs.sort_by([("row", "ascending"), ("partner", "ascending")])
    degrees = _compress(np.bincount(arcs["row"].to_numpy()).astype(np.int32))
    neighbors = _compress(arcs["partner"].to_numpy())
    return pa.table(
        {
            "block": [key[0]],
            "other": [key[1]],
            "degrees": [degrees],
            "partners": [neighbors],
        }
    )


def _arcs_from(
    src_rows: np.ndarray, route: dict, height: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each local row's neighbour count in another block's `src_rows`, and their indices."""
    positions = np.full(height, -1, np.int32)
    positions[src_rows] = np.arange(len(src_rows))
    sources = positions[_decompress(route["partners"], np.int32)]
    degrees = _decompress(route["degrees"], np.int32)
    targets = np.repeat(np.arange(len(degrees)), degrees)
    return np.bincount(targets[sources >= 0], minlength=height), sources[sources >= 0]


def _propagate_maxima(
    shape: tuple[int, int],
    state_parts: list[PackedTile],
    rows: np.ndarray,
    inbox: Inbox,
    score_rows: Callable[[np.ndarray], np.ndarray],
) -> dict:
    """Run one hop on a tile. Return changed rows as `news`, their `gains`, the rest as `state`."""
    codes, values = _assemble_tile(shape, state_parts)
    new_codes, new_values = _dictionary_encode(
        _merge_maxima(values.take(codes[rows], axis=0), rows, inbox)
    )
    gains = score_rows(new_values)[new_codes] - score_rows(values)[codes[rows]]
    is_changed = gains != 0
    changed_rows = rows[is_changed].astype(np.int32)
    codes[changed_rows] = 0
    unchanged_rows = np.flatnonzero(codes)
    return {
        "news": _pack_encoded(changed_rows, new_codes[is_changed], new_values),
        "state": _pack_encoded(unchanged_rows, codes[unchanged_rows], values),
        "gains": (
            [_compress(changed_rows), _compress(gains[is_changed].astype(np.int64))]
            if len(changed_rows)
            else None
        ),
    }


def _assemble_tile(
    shape: tuple[int, int], parts: list[PackedTile]
) -> tuple[np.ndarray, np.ndarray]:
    """Merge `parts` into the codes and values of a full byte tile. Code 0 is the all-zero row."""
    codes = np.zeros(shape[0], np.int32)
    values = [np.zeros((1, shape[1]), np.uint8)]
    for part in parts:
        part_codes, part_values = _unpack_encoded(part, shape[1])
        codes[_unpack_row_indices(part)] = part_codes + sum(map(len, values))
        values.append(part_values)
    merged_codes, values = _dictionary_encode(np.concatenate(values))
    return merged_codes[codes], values


def _merge_maxima(matrix: np.ndarray, rows: np.ndarray, inbox: Inbox) -> np.ndarray:
    """Merge deduplicated messages by element-wise maximum into `matrix`, which holds `rows`."""
    for counts, sources, payload in inbox:
        codes, values = _unpack_encoded(payload, matrix.shape[1])
        pairs = np.sort(
            np.repeat(np.arange(len(rows)) << 32, counts[rows]) | codes[sources]
        )
        pairs = pairs[np.diff(pairs, prepend=-1) != 0]
        distinct_counts = np.bincount(pairs >> 32, minlength=len(rows))
        _aggregate_messages(
            matrix, np.maximum, distinct_counts, pairs & 0xFFFFFFFF, values
        )
    return matrix


def _aggregate_messages(
    acc: np.ndarray,
    reducer: np.ufunc,
    counts: np.ndarray,
    sources: np.ndarray,
    values: np.ndarray,
) -> None:
    """Reduce into each `acc[i]`, in place, the `values` of the next `counts[i]` `sources`."""
    offsets = np.cumsum(counts) - counts
    # Rows with the same message count are reduced together.
    for count in np.flatnonzero(np.bincount(counts)[1:]) + 1:
        rows = np.flatnonzero(counts == count)
        batch_size = max(1, ROWS_PER_BATCH // count)
        for start in range(0, len(rows), batch_size):
            batch = rows[start : start + batch_size]
            messages = values.take(
                sources[offsets[batch] + np.arange(count)[:, None]], axis=0
            )
            acc[batch] = reducer(acc.take(batch, axis=0), reducer.reduce(messages))
