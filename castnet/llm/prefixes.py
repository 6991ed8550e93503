"""Shingle sets and their token-combination prefix signatures (based on Wang et al., 2016).

Shingles are sorted by ascending document frequency. Two similar sets must overlap within short
prefixes of that order. A single frequent shingle would match too many sets, so for frequent
shingles the prefix is extended and only combinations of two or three are indexed.
"""

import math
from collections import defaultdict
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from castnet.llm.arrays import (
    distinct,
    list_array,
    look_up,
    sizes_to_offsets,
    rolling_hashes,
)
from castnet.llm.blocks import Blocks, assign_buckets, pack_messages, unpack_messages
from castnet.llm.words import TokenizedTexts

# Each high-frequency class is split into roughly one group per this many shingles in the set.
# Combinations are formed within a group, which keeps their count linear in the set size.
SHINGLES_PER_GROUP = 8
# Below this threshold, long prefixes would produce too many triples, so pairs are used instead.
MIN_THRESHOLD_FOR_TRIPLES = 0.7

_SET_DESCRIPTION_SCHEMA = """digest binary, first_id bigint, copies bigint, size bigint, centrality double,
    shared array<bigint>, signatures array<bigint>"""


@dataclass(frozen=True)
class Similarity:
    """Matches sets of `shingle`-word shingles whose Jaccard similarity is at least `threshold`.

    Shingles with a document frequency up to `class_limits[0]` are indexed individually, those up
    to `class_limits[1]` in pairs, and the rest in triples. The limits affect only performance,
    never the result.
    """

    shingle: int = 5
    threshold: float = 0.8
    class_limits: tuple[int, int] = (32, 1024)

    def __post_init__(self):
        if self.shingle < 1 or not 0 < self.ratio <= 1:
            raise ValueError(
                "A shingle needs a word, and the threshold lies above 0 and up to 1"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so boundary cases use exact integer arithmetic."""
        return Fraction(round(self.threshold * 1_000_000), 1_000_000)

    def links(self, overlap, size, other_size):
        """Return whether two sets meet the threshold. Accepts scalars, arrays or columns."""
        ratio = self.ratio
        return (
            overlap * ratio.denominator
            >= (size + other_size - overlap) * ratio.numerator
        )

    def signatures(
        self, shared: np.ndarray, frequencies: np.ndarray, size: int
    ) -> np.ndarray:
        """Return a set's signature hashes. Any two matching sets share at least one.

        `shared` holds the subset of the set's `size` shingles that also occur in other texts. To
        share no k-combination of a group's n shingles, another set must be missing n - k + 1 of
        them. The prefix is extended until the total exceeds what a matching set can be missing.
        """
        min_overlap = math.ceil(self.ratio * size)
        order = np.lexsort((shared, frequencies))
        limits = self.class_limits[
            : 2 if self.threshold >= MIN_THRESHOLD_FOR_TRIPLES else 1
        ]
        combination_sizes = 1 + np.searchsorted(limits, frequencies[order])
        hashes = set()
        # Both sets in a pair must use the same grouping, based on the smaller set's magnitude.
        for magnitude in range(min_overlap.bit_length() - 1, size.bit_length()):
            group_count = int(self.ratio * 2**magnitude / SHINGLES_PER_GROUP)
            groups = defaultdict(list)
            allowed_misses = len(shared) - min_overlap
            for shingle, k in zip(shared[order].tolist(), combination_sizes.tolist()):
                if allowed_misses < 0:
                    break
                if k == 1 or not group_count:
                    hashes.add(shingle)
                    allowed_misses -= 1
                    continue
                group = groups[k, shingle % group_count]
                hashes.update(
                    sum(rest, shingle) % 2**64 for rest in combinations(group, k - 1)
                )
                group.append(shingle)
                allowed_misses -= len(group) >= k
        return np.array(sorted(hashes), np.uint64)


def describe_sets(
    blocks: Blocks, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Summarise the shingle set of each distinct text in `texts (digest, row_key, copies)`.

    `size` is the total shingle count; `shared` lists the shingles that may occur in other texts.
    If there are too few to meet the threshold, `shared` and `signatures` are empty. `centrality`
    is the mean log shingle frequency, which is highest for the least edited of near-duplicates.
    """
    routed_texts = blocks.address(texts)
    counts = blocks.map(
        partial(_emit_shingle_counts, similarity, blocks.buckets),
        "bucket int, block int, keys array<int>, counts array<int>",
        routed_texts,
    )
    messages = routed_texts.unionByName(
        blocks.add_up(counts, at_least=2), allowMissingColumns=True
    )
    return blocks.map(
        partial(_describe_block, similarity, blocks.buckets),
        _SET_DESCRIPTION_SCHEMA,
        messages,
    )


def _shingle_sets(
    docs: pa.Table, chosen: pa.Table, shingle_size: int
) -> list[np.ndarray]:
    chosen_hashes, doc_hashes = (
        pc.struct_field(table["row_key"], "text_hash") for table in (chosen, docs)
    )
    texts = docs["text"].take(pc.index_in(chosen_hashes, doc_hashes.combine_chunks()))
    words = TokenizedTexts([text.lower() for text in texts.to_pylist()])
    shingles = rolling_hashes(words.hashes, shingle_size)
    return [
        (
            distinct(shingles[start : start + count - shingle_size + 1])
            if count >= shingle_size
            else rolling_hashes(words.hashes[start : start + count], max(count, 1))
        )
        for start, count in zip(words.bounds.tolist(), words.counts.tolist())
    ]


def _counter_keys(sets: list[np.ndarray], buckets: int) -> np.ndarray:
    """Build each shingle's counter key from its bucket and 32 hash bits, halving the shuffle size.

    Rare key collisions overestimate a shingle's frequency, but do so consistently across all sets.
    """
    hashes = _concat_hashes(sets)
    return assign_buckets(hashes, buckets) << 32 | hashes.astype(np.uint32)


def _concat_hashes(arrays: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([np.empty(0, np.uint64), *arrays])


def _emit_shingle_counts(
    similarity: Similarity, buckets: int, docs: pa.Table, chosen: pa.Table
) -> pa.Table:
    sets = _shingle_sets(docs, chosen, similarity.shingle)
    counter_keys, counts = np.unique(_counter_keys(sets, buckets), return_counts=True)
    headers = {"bucket": counter_keys >> 32, "block": docs["block"][0].as_py()}
    return pack_messages(
        headers, keys=counter_keys.astype(np.int32), counts=counts.astype(np.int32)
    )


def _describe_block(
    similarity: Similarity, buckets: int, docs: pa.Table, notes: pa.Table
) -> pa.Table:
    chosen, count_messages = (
        notes.filter(notes[name].is_valid()) for name in ("digest", "keys")
    )
    sets = _shingle_sets(docs, chosen, similarity.shingle)
    sizes = np.array([len(shingles) for shingles in sets], np.int64)
    keys, totals, bucket_ids = unpack_messages(
        count_messages, "keys", "totals", "bucket"
    )
    counter_keys = bucket_ids.astype(np.int64) << 32 | keys.view(np.uint32)
    all_frequencies = look_up(
        counter_keys, totals, _counter_keys(sets, buckets), default=1
    )

    shared, signatures = ([shingles[:0] for shingles in sets] for _ in range(2))
    centrality = np.zeros(len(sets))
    ratio = similarity.ratio
    for row, frequencies in enumerate(np.split(all_frequencies, np.cumsum(sizes))[:-1]):
        is_shared = frequencies > 1
        size = len(frequencies)
        if (
            size
            and np.count_nonzero(is_shared) * ratio.denominator
            >= size * ratio.numerator
        ):
            shared[row] = sets[row][is_shared]
            signatures[row] = similarity.signatures(
                shared[row], frequencies[is_shared], size
            )
            centrality[row] = np.log(frequencies).mean()
    return pa.table(
        {
            "digest": chosen["digest"],
            "first_id": pc.struct_field(chosen["row_key"], "doc_id"),
            "copies": chosen["copies"],
            "size": sizes,
            "centrality": centrality,
            "shared": list_array(
                sizes_to_offsets(list(map(len, shared))), _concat_hashes(shared)
            ),
            "signatures": list_array(
                sizes_to_offsets(list(map(len, signatures))), _concat_hashes(signatures)
            ),
        }
    )
