"""Score toxicity over sliding windows using a bidirectional GRU with attention pooling.

Each word is represented by its own embedding and the mean embedding of its character n-grams, so
that unseen forms of a known stem are recognised. The input also includes log-count ratios of toxic
to clean documents (as in Wang and Manning, 2012), which let the network learn from few labels.

A document's score is its maximum window score. Labels are per document, so training selects each
document's highest-scoring window: first by log-count ratio, then by the network's own scores.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from numpy.random import Generator
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from castnet.llm.arrays import (
    LOW_BYTE_MASKS,
    distinct,
    eight_byte_view,
    factorize,
    is_run_start,
    sizes_to_offsets,
    chunk_by_size,
    ragged_indices,
    sum_by_key,
)
from castnet.llm.documents import DOC_ID, apply_text_udf
from castnet.llm.recurrent import (
    Adam,
    Weights,
    layer_gradients,
    new_layer,
    random_matrix,
    run_layer,
    softmax,
)
from castnet.llm.samples import collect_examples, sample_labelled
from castnet.llm.words import WORD_NORMALIZATION_TABLE, TokenizedTexts

WINDOW_WORDS = 32
STRIDE_WORDS = 24
GRAM_BYTES = np.array([5, 7])
# Words and n-grams that occur in fewer sampled documents than this are out of vocabulary.
MIN_DOC_FREQUENCY = 3
EMBEDDING_DIM = 4
BATCH_SIZE = 1024
TRAINING_BATCH_SIZE = 64
EMBEDDING_RATE = 0.05
# Fraction of words masked in training. Their n-grams are kept, so the model learns to use n-grams alone.
WORD_DROPOUT = 0.3

# To avoid label leakage in training, rows 0 and 1 of `evidence` hold leave-one-out ratios that
# exclude one document with that label. This row counts all documents and is used for inference.
_ALL = 2


class _Windows:
    """Sliding windows over a batch of texts, with features for each distinct word.

    Word id k has the hash `hashes[k]` and the n-grams `grams[bounds[k] : bounds[k + 1]]`.
    """

    def __init__(self, texts: Sequence[bytes]):
        self.words = words = TokenizedTexts(
            [text.translate(WORD_NORMALIZATION_TABLE) for text in texts]
        )
        self.hashes, self.kinds = factorize(words.hashes)
        occurrences = np.empty(len(self.hashes), np.int64)
        occurrences[self.kinds] = np.arange(len(self.kinds))
        starts = words.starts[occurrences]
        lengths = (words.ends - words.starts)[occurrences]
        # An n-gram may include the spaces on either side of its word, but never extends past them.
        n_positions = np.maximum(lengths + 3 - GRAM_BYTES.min(), 1)
        word_ids, positions = ragged_indices(n_positions)
        masks = LOW_BYTE_MASKS[
            np.minimum(GRAM_BYTES, (lengths[word_ids] + 2 - positions)[:, None])
        ]
        self.grams = (
            eight_byte_view(words.joined)[starts[word_ids] - 1 + positions, None]
            & masks
        ).ravel()
        self.bounds = sizes_to_offsets(n_positions * len(GRAM_BYTES))

        max_offsets = np.maximum(words.counts - WINDOW_WORDS, 0)
        self.owners, window_indices = ragged_indices(
            -(-max_offsets // STRIDE_WORDS) + (words.counts > 0)
        )
        offsets = np.minimum(window_indices * STRIDE_WORDS, max_offsets[self.owners])
        self.firsts = words.bounds[self.owners] + offsets
        self.ends = np.minimum(
            self.firsts + WINDOW_WORDS, words.bounds[self.owners + 1]
        )

    def kinds_in(self, windows: slice) -> np.ndarray:
        """Return the word ids in the given windows, indexed by (position, window); -1 is padding."""
        positions = self.firsts[windows] + np.arange(WINDOW_WORDS)[:, None]
        return np.where(
            positions < self.ends[windows], self.kinds.take(positions, mode="clip"), -1
        )

    def features_by_text(self) -> np.ndarray:
        """Return a flat array of n-gram and word keys, deduplicated within each text."""
        keys, codes = factorize(np.concatenate([self.grams, self.hashes]))
        text_word_pairs = distinct(self.words.owners() << 32 | self.kinds)
        text_bits = text_word_pairs >> 32 << 32
        word_ids = text_word_pairs & 0xFFFFFFFF
        pair_indices, positions = ragged_indices(np.diff(self.bounds)[word_ids])
        ngram_codes = (
            distinct(
                text_bits[pair_indices]
                | codes[self.bounds[word_ids][pair_indices] + positions]
            )
            & 0xFFFFFFFF
        )
        return np.concatenate([keys[ngram_codes], self.hashes[word_ids]])


@dataclass(frozen=True)
class ToxicityModel:
    """A sorted vocabulary of word and n-gram keys, their embeddings and log-count ratios, and the
    network weights. Each lookup table has one extra entry for out-of-vocabulary keys.
    """

    keys: np.ndarray
    embeddings: np.ndarray
    evidence: np.ndarray
    weights: Weights

    def scores(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the maximum window score for each text."""
        windows = _Windows(texts)
        scores = np.zeros(len(texts))
        np.maximum.at(scores, windows.owners, self.window_scores(windows, _ALL))
        return scores

    def window_scores(self, windows: _Windows, evidence_row: int) -> np.ndarray:
        vectors = self._vectors(windows, *self._entries(windows), evidence_row)
        scores = np.zeros(len(windows.owners))
        for start in range(0, len(scores), BATCH_SIZE):
            batch = slice(start, start + BATCH_SIZE)
            word_ids = windows.kinds_in(batch)
            scores[batch], *_ = self._attend(
                vectors.take(word_ids, axis=0), word_ids >= 0
            )
        return scores

    def window_evidence(self, windows: _Windows, evidence_row: int) -> np.ndarray:
        vectors = self._vectors(windows, *self._entries(windows), evidence_row)
        return (
            vectors[:, 2 * EMBEDDING_DIM :]
            .sum(axis=1)[windows.kinds_in(slice(None))]
            .max(axis=0)
        )

    def learn(
        self,
        texts: Sequence[bytes],
        labels: np.ndarray,
        optimiser: Adam,
        rng: Generator,
    ) -> None:
        """Run one training step on single-window texts, minimising mean cross-entropy."""
        windows = _Windows(texts)
        vocab_indices = self._entries(windows)
        word_ids = windows.kinds_in(slice(None))
        tape = []
        vocab_indices[0][rng.random(len(vocab_indices[0])) < WORD_DROPOUT] = (
            len(self.keys) - 1
        )
        vectors = [
            self._vectors(windows, *vocab_indices, evidence_row)
            for evidence_row in range(_ALL)
        ]
        inputs = np.stack(vectors)[labels, word_ids]
        scores, states, attention, values = self._attend(inputs, word_ids >= 0, tape)
        d_logits = ((scores - labels) / len(labels)).astype(np.float32)
        d_values = attention * d_logits
        d_heads = np.stack(
            [d_values * (values - (attention * values).sum(axis=0)), d_values], axis=1
        )
        gradients, d_inputs = layer_gradients(
            self.weights, tape, self.weights["heads"].T @ d_heads
        )
        d_head_weights = (d_heads @ states.mT).sum(axis=0)
        optimiser.step(
            gradients | {"heads": d_head_weights, "bias": d_logits.sum(keepdims=True)}
        )

        # Use plain SGD for the embeddings so that rare words stay near zero and do not overfit.
        d_vectors = np.zeros_like(vectors[0])
        np.add.at(d_vectors, word_ids, EMBEDDING_RATE * d_inputs.mT)
        ngram_counts = np.diff(windows.bounds)
        for dim, table in enumerate(self.embeddings):
            d_ngrams = np.repeat(
                d_vectors[:-1, EMBEDDING_DIM + dim] / np.float32(ngram_counts),
                ngram_counts,
            )
            np.subtract.at(table, vocab_indices[0], d_vectors[:-1, dim])
            np.subtract.at(table, vocab_indices[1], d_ngrams)

    def _entries(self, windows: _Windows) -> list[np.ndarray]:
        """Look up the vocabulary indices of the words and of the n-grams."""
        keys, codes = factorize(np.concatenate([windows.hashes, windows.grams]))
        positions = np.searchsorted(self.keys[:-1], keys)
        vocab_indices = np.where(
            self.keys[positions] == keys, positions, len(self.keys) - 1
        )
        return np.split(vocab_indices[codes], [len(windows.hashes)])

    def _vectors(
        self,
        windows: _Windows,
        word_indices: np.ndarray,
        ngram_indices: np.ndarray,
        evidence_row: int,
    ) -> np.ndarray:
        """Build an input vector for each distinct word, followed by a zero vector for padding."""
        starts = windows.bounds[:-1]
        ngram_counts = np.diff(windows.bounds)
        ratios = self.evidence[evidence_row][ngram_indices]
        features = [
            *self.embeddings[:, word_indices],
            *(
                np.add.reduceat(table[ngram_indices], starts) / ngram_counts
                for table in self.embeddings
            ),
            self.evidence[evidence_row][word_indices],
            np.maximum.reduceat(ratios, starts),
            np.add.reduceat(ratios, starts) / ngram_counts,
        ]
        return np.pad(np.stack(features, axis=1, dtype=np.float32), [(0, 1), (0, 0)])

    def _attend(
        self, inputs: np.ndarray, mask: np.ndarray, tape: list | None = None
    ) -> tuple:
        """Return window scores and per-position hidden states, attention weights and values."""
        states = run_layer(self.weights, inputs.mT, tape)
        attention_logits, values = np.moveaxis(self.weights["heads"] @ states, 1, 0)
        attention = softmax(np.where(mask, attention_logits, -np.inf), axis=0)
        logits = (attention * values).sum(axis=0) + self.weights["bias"]
        return (
            (1 + np.tanh(logits / 2, dtype=np.float64)) / 2,
            states,
            attention,
            values,
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_docs: int = 4000,
    max_bytes: int = 16 << 20,
    hidden_size: int = 12,
    steps: int = 300,
    seed: int = 0,
) -> ToxicityModel:
    """Train a model on `labels (doc_id, toxic)`, ignoring rows where `toxic` is not 0 or 1.

    The model is fitted on a sample of at most `max_docs` labelled documents and `max_bytes` of
    text, class-balanced if there are enough toxic ones. With no examples it flags nothing as toxic.
    """
    valid_labels = labels.selectExpr("doc_id", "int(toxic) AS label").filter(
        "label IN (0, 1)"
    )
    texts, targets = collect_examples(
        sample_labelled(docs, valid_labels, max_docs, seed), max_docs, max_bytes
    )
    texts_by_class = [
        [text for text, label in zip(texts, targets) if label == class_id]
        for class_id in (0, 1)
    ]
    return _fit(texts_by_class, hidden_size, steps, np.random.default_rng(seed))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `(doc_id, score)`: the maximum window score in [0, 1], or 0 if there are no words."""
    prediction = apply_text_udf(
        lambda texts: [model.scores(texts)], "score double", 1 << 20
    )
    return docs.select(expr(DOC_ID), prediction["score"].alias("score"))


def _fit(
    texts_by_class: Sequence[list[bytes]], hidden_size: int, steps: int, rng: Generator
) -> ToxicityModel:
    keys, ratios = _compute_log_count_ratios(texts_by_class)
    weights = new_layer(rng, 2 * EMBEDDING_DIM + 3, hidden_size) | {
        "heads": random_matrix(rng, 2, 2 * hidden_size, scale=0.3),
        "bias": np.full(1, -2, np.float32),
    }
    model = ToxicityModel(
        keys, np.zeros((EMBEDDING_DIM, len(keys)), np.float32), ratios, weights
    )
    optimiser = Adam(weights, 0.02, steps)
    for score_fn in (model.window_evidence, model.window_scores):
        examples = [
            (text, label)
            for label, texts in enumerate(texts_by_class)
            for chunk in chunk_by_size(texts, 1 << 20)
            for text in _most_toxic_windows(_Windows(chunk), score_fn, label)
        ]
        for _ in range(steps // 2 if examples else 0):
            batch_indices = rng.integers(len(examples), size=TRAINING_BATCH_SIZE)
            texts, labels = zip(*(examples[index] for index in batch_indices))
            model.learn(texts, np.array(labels), optimiser, rng)
    return model


def _most_toxic_windows(
    windows: _Windows, score_fn: Callable, label: int
) -> list[bytes]:
    order = np.lexsort((-score_fn(windows, label), windows.owners))
    top_windows = order[is_run_start(windows.owners[order])]
    return list(
        map(
            windows.words.phrase, windows.firsts[top_windows], windows.ends[top_windows]
        )
    )


def _compute_log_count_ratios(
    texts_by_class: Sequence[list[bytes]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the vocabulary keys and their smoothed log-count ratios of toxic to clean documents."""
    # Each count packs the clean document frequency in its low 32 bits and the toxic one in its high 32.
    keys = np.empty(0, np.uint64)
    counts = np.empty(0, np.int64)
    for label, texts in enumerate(texts_by_class):
        for chunk in chunk_by_size(texts):
            chunk_keys, chunk_counts = np.unique(
                _Windows(chunk).features_by_text(), return_counts=True
            )
            chunk_counts <<= 32 * label
            keys, counts = sum_by_key(
                np.append(keys, chunk_keys), np.append(counts, chunk_counts)
            )
    clean, toxic = counts & 0xFFFFFFFF, counts >> 32
    prior_odds = (toxic.sum() + 1) / (clean.sum() + 1)
    in_vocab = clean + toxic >= MIN_DOC_FREQUENCY
    clean, toxic = np.append(clean[in_vocab], 0), np.append(toxic[in_vocab], 0)
    count_pairs = [
        (np.maximum(clean - 1, 0), toxic),
        (clean, np.maximum(toxic - 1, 0)),
        (clean, toxic),
    ]
    ratios = [
        np.log((toxic + 1) / (clean * prior_odds + 1)) for clean, toxic in count_pairs
    ]
    return np.append(keys[in_vocab], np.uint64(0)), np.array(ratios, np.float32)
