"""Whole-word phrase matching with pyahocorasick."""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence

import ahocorasick

# Maximum length of the phrase suffix stored in the automaton; the rest is verified on each match.
# pyahocorasick traverses keys recursively, so a very long key would overflow the stack. In a run
# of identical bytes, the number of steps per byte also equals the key length.
KEY_BYTES = 256


class PhraseAutomaton:
    """Finds all occurrences of many phrases in one pass. Phrases are space-separated words."""

    def __init__(self, phrases: Mapping[bytes, object]):
        entries_by_suffix = defaultdict(list)
        for phrase, value in phrases.items():
            pattern = _encode_delimited(phrase)
            entries_by_suffix[pattern[-KEY_BYTES:]].append(
                (pattern, phrase.count(b" ") + 1, value)
            )
        self._automaton = ahocorasick.Automaton()
        for suffix, entries in entries_by_suffix.items():
            self._automaton.add_word(suffix, entries)
        self._automaton.make_automaton()

    def find(self, words: Sequence[bytes]) -> Iterator[tuple[int, int, object]]:
        """Yield each match's start word index, exclusive end word index and phrase value."""
        if not len(self._automaton):
            return
        text = _encode_delimited(b" ".join(words))
        end = prev_position = 0
        for position, entries in self._automaton.iter(text):
            end += text.count(" ", prev_position, position)
            prev_position = position
            for pattern, n_words, value in entries:
                if text.endswith(pattern, 0, position + 1):
                    yield end - n_words, end, value


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent half-open intervals and return them in sorted order."""
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            start, prev_end = merged.pop()
            end = max(end, prev_end)
        merged.append((start, end))
    return merged


def _encode_delimited(phrase: bytes) -> str:
    """Map each byte to one character and pad with spaces so matches align with word boundaries."""
    return f" {phrase.decode('latin-1')} "
