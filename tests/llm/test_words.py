from hypothesis import given
from hypothesis import strategies as st

from castnet.llm.arrays import chunk_by_size
from castnet.llm.phrases import PhraseAutomaton, merge_spans
from castnet.llm.words import TokenizedTexts

pieces = st.sampled_from(
    [b"a", b"b", b"\x00", b"\xc3\xa4", b"12345678", b" ", b"\n", b"\x0b"]
)
texts = st.lists(st.lists(pieces, max_size=30).map(b"".join), max_size=5)


@given(texts, st.integers(1, 3))
def test_window_hashes_are_equal_iff_words_are_equal(texts, window_size):
    tokenized = TokenizedTexts(texts)
    text_indices, starts, hashes = tokenized.windows(window_size)
    expected = [
        (text_index, b" ".join(words[pos : pos + window_size]))
        for text_index, words in enumerate(map(bytes.split, texts))
        for pos in range(len(words) - window_size + 1)
    ]
    phrases = [tokenized.phrase(start, start + window_size) for start in starts]
    assert list(zip(text_indices, phrases)) == expected
    assert len(set(phrases)) == len(set(hashes)) == len(set(zip(phrases, hashes)))


@given(texts, st.integers(1, 40))
def test_chunking_preserves_all_texts_in_order(texts, limit):
    assert [text for chunk in chunk_by_size(texts, limit) for text in chunk] == texts


def test_phrases_match_whole_words_and_may_overlap():
    automaton = PhraseAutomaton({b"a a": 1, b"a": 2, b"a ab": 3})
    matches = sorted(automaton.find(b"ba a a ab".split()))
    assert matches == [(1, 2, 2), (1, 3, 1), (2, 3, 2), (2, 4, 3)]
    assert list(PhraseAutomaton({}).find([b"a"])) == []


def test_very_long_phrases_are_compared_in_full():
    long_word = b"x" * 2_000_000
    automaton = PhraseAutomaton({b"a " + long_word: 1, b"b " + long_word: 2})
    assert list(automaton.find([b"c", long_word, b"b", long_word])) == [(2, 4, 2)]


def test_merges_overlapping_and_adjacent_spans():
    assert merge_spans([(5, 6), (0, 4), (1, 2), (6, 8)]) == [(0, 4), (5, 8)]
