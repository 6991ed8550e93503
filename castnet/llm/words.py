"""Vectorized word tokenization and hashing for batches of texts."""

from collections.abc import Sequence

import numpy as np

from castnet.llm.arrays import (
    LOW_BYTE_MASKS,
    eight_byte_view,
    mix64,
    sizes_to_offsets,
    ragged_indices,
    rolling_hashes,
)

_IS_WORD_BYTE = bytes(not bytes([byte]).isspace() for byte in range(256))

# Table for `bytes.translate`: lowercases A-Z and replaces non-alphanumeric ASCII with spaces.
WORD_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or bytes([byte]).isalnum() else 0x20 for byte in range(256)
).lower()


class TokenizedTexts:
    """A batch of texts split on ASCII whitespace, with words indexed across the whole batch.

    Text i contains words `bounds[i]` to `bounds[i + 1]` (exclusive), and word j is
    `joined[starts[j] : ends[j]]`. `hashes[j]` is a 64-bit hash of the entire word.
    """

    def __init__(self, texts: Sequence[bytes]):
        self.joined = b" ".join([b"", *texts, b" " * 8])
        is_word_byte = np.frombuffer(self.joined.translate(_IS_WORD_BYTE), np.bool_)
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts, self.ends = boundaries.reshape(-1, 2).T.copy()
        self.bounds = np.searchsorted(
            self.starts, sizes_to_offsets([len(text) + 1 for text in texts])
        )
        self.counts = np.diff(self.bounds)
        self.hashes = self._hash_words()

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, first word index and hash of each `length`-word sliding window."""
        text_indices, positions = ragged_indices(
            np.maximum(self.counts - length + 1, 0)
        )
        starts = self.bounds[text_indices] + positions
        return text_indices, starts, rolling_hashes(self.hashes, length)[starts]

    def phrase(self, start: int, end: int) -> bytes:
        """Return words `start` to `end` (exclusive), joined by single spaces."""
        return b" ".join(self.joined[self.starts[start] : self.ends[end - 1]].split())

    def _hash_words(self) -> np.ndarray:
        view = eight_byte_view(self.joined)
        lengths = self.ends - self.starts
        hashes = mix64(view[self.starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        long_words = np.flatnonzero(lengths > 8)
        long_indices, chunk_indices = ragged_indices((lengths[long_words] - 1) // 8)
        word_indices = long_words[long_indices]
        offsets = 8 * chunk_indices + 8
        chunks = (
            view[self.starts[word_indices] + offsets]
            & LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - offsets, 8)]
        )
        np.add.at(hashes, word_indices, mix64(mix64(chunks) + offsets.view(np.uint64)))
        return mix64(hashes + lengths.view(np.uint64))
