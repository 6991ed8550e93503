"""Order MinHash fingerprints (Marçais et al., 2019), a locality-sensitive hash for edit distance.

Standard MinHash treats a text as a set of k-mers. Order MinHash tags each k-mer with its occurrence
index to capture repetition, and each hash function selects several k-mers to capture their order.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castnet.llm.arrays import GOLDEN_GAMMA, is_run_start, mix64, rolling_hashes
from castnet.llm.documents import DOC_ID

# K-mers are ranked in batches of this size so that the rank matrix fits in the CPU cache.
KMERS_PER_STEP = 2048
# Texts are padded with this invalid code point so that even an empty text has k-mers.
_PADDING = 0x110000
_ENTRY_BYTES = 4


@dataclass(frozen=True)
class OrderMinHash:
    """A fingerprint scheme with `entries` hashes, each over `picks` k-mers of `kmer` code points."""

    kmer: int = 8
    picks: int = 2
    entries: int = 64
    seed: int = 0

    def __post_init__(self):
        if not 1 <= self.picks < self.kmer or self.entries < 1:
            raise ValueError("A fingerprint needs entries, and 1 <= picks < kmer")

    def fingerprints(self, *text_cols: Column | str) -> Column:
        """Return an array with one binary fingerprint per text column, treating null as empty.

        Duplicate texts within a batch of rows are fingerprinted only once.
        """

        def compute(lists: pa.Array) -> pa.Array:
            encoded = lists.flatten().fill_null(b"").dictionary_encode()
            fingerprints = pa.array(
                [self._of(text.as_py()) for text in encoded.dictionary], pa.binary()
            )
            return pa.ListArray.from_arrays(
                lists.offsets, fingerprints.take(encoded.indices)
            )

        as_bytes = F.array(*text_cols).cast("array<string>").cast("array<binary>")
        return F.arrow_udf(compute, "array<binary>")(as_bytes)

    def likeness(self, left: Column, right: Column) -> Column:
        """Return the similarity of two fingerprints: the fraction of matching entries, 0 to 1."""
        width = F.lit(_ENTRY_BYTES)
        starts = F.sequence(F.lit(1), F.lit(self.entries * _ENTRY_BYTES), width)
        matches = F.filter(
            starts, lambda pos: left.substr(pos, width) == right.substr(pos, width)
        )
        return F.size(matches) / self.entries

    def _of(self, text: bytes) -> bytes:
        code_points = np.frombuffer(
            text.decode(errors="replace").encode("utf-32-le"), "<u4"
        )
        padding = np.full(self.kmer - 1, _PADDING, np.uint64)
        kmers = rolling_hashes(
            mix64(np.concatenate([padding, code_points, padding])), self.kmer
        )
        hashes = np.zeros(self.entries, np.uint64)
        for selected in kmers[np.sort(self._least(_hash_occurrences(kmers)), axis=1)].T:
            hashes = mix64(hashes * GOLDEN_GAMMA + selected)
        return hashes.astype("<u4").tobytes()

    def _least(self, elements: np.ndarray) -> np.ndarray:
        """Return the indices of the `picks` lowest-ranked elements for each hash function."""
        salts = np.arange(self.entries, dtype=np.uint64) + np.uint64(
            1 + (self.seed << 32)
        )
        multipliers = (mix64(salts * GOLDEN_GAMMA).astype(np.uint32) | 1)[:, None]
        n_steps = -(-len(elements) // KMERS_PER_STEP)
        bounds = [len(elements) * step // n_steps for step in range(n_steps + 1)]
        candidates = np.hstack(
            [
                start + _pop_min_indices(multipliers * elements[start:end], self.picks)
                for start, end in zip(bounds, bounds[1:])
            ]
        )
        min_indices = _pop_min_indices(multipliers * elements[candidates], self.picks)
        return np.take_along_axis(candidates, min_indices, axis=1)


def fingerprint_documents(
    docs: DataFrame, scheme: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Return `(doc_id, fingerprint)` for each full text. Equal texts get equal fingerprints."""
    return docs.select(
        F.expr(DOC_ID), scheme.fingerprints("text")[0].alias("fingerprint")
    )


def _hash_occurrences(kmers: np.ndarray) -> np.ndarray:
    """Return a 32-bit hash of each k-mer combined with its number of previous occurrences."""
    index = np.arange(len(kmers), dtype=np.uint64)
    bits = len(kmers).bit_length()
    # Pack positions into the low bits so a plain sort groups equal k-mers and keeps their order.
    packed = np.sort(kmers << bits | index)
    order = (packed & ((1 << bits) - 1)).view(np.int64)
    occurrence_index = index - np.maximum.accumulate(
        index * is_run_start(packed >> bits)
    )
    hashes = np.empty(len(kmers), np.uint32)
    hashes[order] = mix64(kmers[order] + occurrence_index * GOLDEN_GAMMA)
    return hashes


def _pop_min_indices(ranks: np.ndarray, count: int) -> np.ndarray:
    """Return the column indices of each row's `count` smallest values, overwriting those values."""
    rows = np.arange(len(ranks))
    columns = np.empty((len(ranks), count), np.int64)
    for i in range(count):
        columns[:, i] = ranks.argmin(axis=1)
        ranks[rows, columns[:, i]] = 0xFFFFFFFF
    return columns
