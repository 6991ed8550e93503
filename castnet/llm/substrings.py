"""Deduplicate passages across documents using sharded Aho-Corasick automata.

1. Each block of documents emits its window hashes, each with the first document containing it.
2. For a hash found in several blocks, each block is asked to send the window to the next one in
   `doc_id` order. Chaining bounds a block's cost by its own size, however frequent the window is.
3. Blocks respond with the window text, merging consecutive windows into passages.
4. Each block compiles the passages it received and its internal duplicates into automata, and scans
   all its documents with them. Only these exact whole-word matches are removed.

A hash collision therefore cannot cause a false removal. It can hide a window's earlier occurrence,
with probability (number of windows) / 2^64.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from castnet.llm.arrays import is_run_start, chunk_by_size
from castnet.llm.blocks import (
    Blocks,
    assign_buckets,
    pack_messages,
    expand_repeats,
    unpack_messages,
)
from castnet.llm.documents import DOC_ID, ROW_KEY, TEXT_BYTES
from castnet.llm.phrases import PhraseAutomaton, merge_spans
from castnet.llm.words import TokenizedTexts

# Maximum total phrase size per automaton. The automaton uses about 70 times as much memory.
AUTOMATON_BYTES = 1 << 20

_SPANS = pa.list_(pa.struct({"first_word": pa.int64(), "end_word": pa.int64()}))


def remove_repeated_passages(docs: DataFrame, window: int = 13) -> DataFrame:
    """Remove passages duplicated across documents, keeping them only in the earliest document.

    Words are split on ASCII whitespace and compared exactly. A word is removed if it is part of
    `window` consecutive words that also occur in the original text of a document with a smaller id.
    Returns `(doc_id, n_words, n_removed, removed, kept_text)`, where `removed` lists the removed
    spans by word index and `kept_text` is the remaining words joined by single spaces.

    Duplicates within a document, or between rows with the same id, are kept. Null ids are
    unordered, so those rows have nothing removed and cause no removals from other rows.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    blocks = Blocks.deal(docs.selectExpr(ROW_KEY, DOC_ID, f"{TEXT_BYTES} AS text"))
    window_hashes = blocks.map(
        partial(_emit_window_hashes, window, blocks.buckets),
        "bucket int, block int, hashes array<bigint>, doc_ids array<bigint>",
    )
    requests = blocks.by_bucket(
        _build_passage_requests,
        "block int, hashes array<bigint>, takers array<int>",
        window_hashes,
    )
    passages = blocks.map(
        partial(_fetch_passages, window),
        "block int, doc_id bigint, text binary",
        requests,
    )
    deduplicated = blocks.map(
        partial(_remove_passages, window),
        "doc_id bigint, repeats bigint, n_words bigint, "
        "removed array<struct<first_word: bigint, end_word: bigint>>, kept binary",
        passages,
    )
    n_removed = (
        "aggregate(removed, 0L, (n, span) -> n + span.end_word - span.first_word)"
    )
    return expand_repeats(deduplicated).selectExpr(
        "doc_id",
        "n_words",
        f"{n_removed} AS n_removed",
        "removed",
        "string(kept) AS kept_text",
    )


class _Windows:
    """A block's windows, sorted by document and position. `kinds` indexes each into `hashes`."""

    def __init__(self, docs: pa.Table, window: int):
        self.block = docs["block"][0].as_py()
        self.length = window
        docs = docs.filter(docs["doc_id"].is_valid()).sort_by("doc_id")
        self.words = TokenizedTexts(docs["text"].to_pylist())
        self.doc_ids = docs["doc_id"].to_numpy()
        self.owners, self.firsts, hashes = self.words.windows(window)
        self.hashes, self.kinds = np.unique(hashes, return_inverse=True)
        self.earliest = np.full(len(self.hashes), len(hashes))
        np.minimum.at(self.earliest, self.kinds, np.arange(len(hashes)))

    def passages(self, hash_ids: np.ndarray, takers: np.ndarray) -> pa.Table:
        """Return each hash's earliest window for its destination block, merging adjacent ones."""
        order = np.lexsort((self.earliest[hash_ids], takers))
        positions = self.earliest[hash_ids[order]]
        takers = takers[order]
        is_start = is_run_start(
            takers, self.owners[positions], positions - np.arange(len(positions))
        )
        texts = pa.array(
            _extract_phrases(self.words, self.firsts[positions], is_start, self.length),
            pa.binary(),
        )
        doc_ids = self.doc_ids[self.owners[positions[is_start]]]
        return pa.table({"block": takers[is_start], "doc_id": doc_ids, "text": texts})

    def recurring(self) -> pa.Table:
        """Return the passages that occur in more than one document of this block."""
        hash_ids = np.unique(
            self.kinds[self.owners != self.owners[self.earliest][self.kinds]]
        )
        return self.passages(hash_ids, np.full(len(hash_ids), self.block))

    def phrases(self, passages: pa.Table) -> Iterator[tuple[bytes, int]]:
        """Split passages wherever an overlap with a document in this block starts or ends.

        Returns `(phrase, doc_id)` pairs. A phrase occurs in full wherever any of its windows does.
        """
        words = TokenizedTexts(passages["text"].to_pylist())
        passage_indices, starts, hashes = words.windows(self.length)
        hash_ids = np.searchsorted(self.hashes, hashes)
        is_start = is_run_start(passage_indices)
        is_start[1:] |= self._sole_successors[hash_ids[:-1]] != hash_ids[1:]
        doc_ids = passages["doc_id"].to_numpy()[passage_indices[is_start]]
        return zip(
            _extract_phrases(words, starts, is_start, self.length), doc_ids.tolist()
        )

    @property
    def _sole_successors(self) -> np.ndarray:
        """For each hash id, the id that always follows it and occurs nowhere else, or -1."""
        next_ids = np.where(
            np.roll(is_run_start(self.owners), -1), -1, np.roll(self.kinds, -1)
        )
        successors = next_ids[self.earliest]
        successors[self.kinds[next_ids != successors[self.kinds]]] = -1
        counts = np.bincount(self.kinds, minlength=len(successors))
        return np.where(counts[successors] == counts, successors, -1)


def _extract_phrases(
    words: TokenizedTexts, starts: np.ndarray, is_start: np.ndarray, window: int
) -> list[bytes]:
    """Return the text of each run of windows, given their start indices and a run-start mask."""
    ends = starts[np.roll(is_start, -1)] + window
    return [
        words.phrase(start, end)
        for start, end in zip(starts[is_start].tolist(), ends.tolist())
    ]


def _emit_window_hashes(window: int, buckets: int, docs: pa.Table) -> pa.Table:
    windows = _Windows(docs, window)
    # Sort by position within each message so that the doc ids form highly compressible runs.
    bucket_ids = assign_buckets(windows.hashes, buckets)
    order = np.argsort(bucket_ids << 32 | windows.earliest)
    doc_ids = windows.doc_ids[windows.owners[windows.earliest[order]]]
    headers = {"bucket": bucket_ids[order], "block": windows.block}
    return pack_messages(headers, hashes=windows.hashes[order], doc_ids=doc_ids)


def _build_passage_requests(parcels: pa.Table) -> pa.Table:
    hashes, doc_ids, blocks = unpack_messages(parcels, "hashes", "doc_ids", "block")
    order = np.argsort(hashes)
    is_start = is_run_start(hashes[order])
    shared = order[~(is_start & np.roll(is_start, -1))]
    shared = shared[np.lexsort((blocks[shared], doc_ids[shared], hashes[shared]))]
    hashes = hashes[shared]
    doc_ids = doc_ids[shared]
    blocks = blocks[shared]
    previous = (
        np.maximum.accumulate(np.arange(len(shared)) * is_run_start(hashes, doc_ids))
        - 1
    )
    receivers = np.flatnonzero((previous >= 0) & (hashes[previous] == hashes))
    receivers = receivers[np.lexsort((blocks[receivers], blocks[previous[receivers]]))]
    return pack_messages(
        {"block": blocks[previous[receivers]]},
        hashes=hashes[receivers],
        takers=blocks[receivers],
    )


def _fetch_passages(window: int, docs: pa.Table, requests: pa.Table) -> pa.Table:
    windows = _Windows(docs, window)
    hashes, receivers = unpack_messages(requests, "hashes", "takers")
    return windows.passages(
        np.searchsorted(windows.hashes, hashes.view(np.uint64)), receivers
    )


def _min_doc_id_by_phrase(
    window: int, docs: pa.Table, shown: pa.Table
) -> dict[bytes, int]:
    """Map each of a block's candidate phrases to the smallest doc id known to contain it."""
    windows = _Windows(docs, window)
    local_duplicates = windows.recurring()
    passages = pa.concat_tables([local_duplicates, shown.cast(local_duplicates.schema)])
    min_doc_ids = {}
    for phrase, doc_id in windows.phrases(passages):
        min_doc_ids[phrase] = min(doc_id, min_doc_ids.get(phrase, doc_id))
    return min_doc_ids


def _remove_passages(window: int, docs: pa.Table, shown: pa.Table) -> pa.Table:
    min_doc_ids = _min_doc_id_by_phrase(window, docs, shown)
    doc_ids = docs["doc_id"].to_pylist()
    texts = docs["text"].to_pylist()
    removed = [[] for _ in texts]
    for shard in chunk_by_size(list(min_doc_ids), AUTOMATON_BYTES):
        automaton = PhraseAutomaton({phrase: min_doc_ids[phrase] for phrase in shard})
        for doc_id, text, spans in zip(doc_ids, texts, removed):
            if doc_id is not None:
                matches = automaton.find(text.split())
                spans += merge_spans(
                    (start, end) for start, end, min_id in matches if min_id < doc_id
                )
    removed = [merge_spans(spans) for spans in removed]
    n_words, cleaned_texts = zip(*map(_remove_spans, texts, removed))
    columns = {
        "n_words": n_words,
        "removed": pa.array(removed, _SPANS),
        "kept": cleaned_texts,
    }
    return pa.table({"doc_id": docs["doc_id"], "repeats": docs["repeats"], **columns})


def _remove_spans(text: bytes, spans: list[tuple[int, int]]) -> tuple[int, bytes]:
    words, kept_words, cursor = text.split(), [], 0
    for start, end in spans:
        kept_words += words[cursor:start]
        cursor = end
    return len(words), b" ".join(kept_words + words[cursor:])
