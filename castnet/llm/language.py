"""Language identification using a bidirectional GRU that classifies every byte of a text."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from numpy.random import Generator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castnet.llm.arrays import list_array, ragged_indices
from castnet.llm.documents import DOC_ID, apply_text_udf
from castnet.llm.recurrent import (
    Adam,
    Weights,
    layer_gradients,
    new_layer,
    random_matrix,
    run_layer,
    softmax,
    table_gradient,
)
from castnet.llm.samples import collect_examples, sample_labelled

UNDETERMINED = "und"
# Texts are split into consecutive chunks of CHUNK_BYTES and processed BATCH_SIZE chunks at a time.
CHUNK_BYTES = 64
BATCH_SIZE = 1024
TRAINING_BATCH_SIZE = 96
EMBEDDING_DIM = 8
# Pads the last chunk of a text. This byte never occurs in valid UTF-8.
_PADDING = b"\xff"


@dataclass(frozen=True)
class LanguageModel:
    """Classifier with byte embeddings, a GRU layer and a per-position softmax over `languages`."""

    languages: Sequence[str]
    weights: Weights

    def shares(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return each text's language probabilities, averaged over all its bytes."""
        chunks, text_indices = _chunk_texts(texts)
        totals = np.zeros((len(texts), len(self.languages)))
        for start in range(0, len(chunks), BATCH_SIZE):
            byte_ids = chunks[start : start + BATCH_SIZE].T.copy()
            _, probs = self._label(byte_ids)
            probs *= (byte_ids != _PADDING[0])[:, None]
            np.add.at(
                totals, text_indices[start : start + BATCH_SIZE], probs.sum(axis=0).T
            )
        return totals / np.maximum(totals.sum(axis=1, keepdims=True), 1e-9)

    def gradients(self, byte_ids: np.ndarray, labels: np.ndarray) -> Weights:
        """Compute mean cross-entropy gradients, applying a chunk's label to all its positions."""
        tape = []
        states, d_logits = self._label(byte_ids, tape)
        d_logits[:, labels, np.arange(len(labels))] -= 1
        d_logits *= (byte_ids != _PADDING[0])[:, None] / np.float32(byte_ids.size)
        grads, d_inputs = layer_gradients(
            self.weights, tape, self.weights["output"].T @ d_logits
        )
        d_embeddings = d_inputs.mT.reshape(byte_ids.size, -1)
        return grads | {
            "bytes": table_gradient(
                self.weights["bytes"], byte_ids.ravel(), d_embeddings
            ),
            "output": (d_logits @ states.mT).sum(axis=0),
            "bias": d_logits.sum(axis=(0, 2))[:, None],
        }

    def _label(self, byte_ids: np.ndarray, tape: list | None = None) -> tuple:
        """Run the forward pass and return hidden states and language probabilities per position."""
        states = run_layer(
            self.weights, self.weights["bytes"].take(byte_ids, axis=0).mT, tape
        )
        return states, softmax(
            self.weights["output"] @ states + self.weights["bias"], axis=1
        )


def train_language_model(
    docs: DataFrame,
    max_docs: int = 2000,
    max_bytes: int = 16 << 20,
    hidden: int = 12,
    steps: int = 400,
    seed: int = 0,
) -> LanguageModel:
    """Train a classifier on the non-null `lang` values of `docs` with backpropagation through time.

    The model is fitted on a sample of at most `max_docs` documents and `max_bytes` of text,
    balanced across languages. For more than a handful of languages, increase the sample limits,
    `hidden` and `steps`.
    """
    labelled = docs.filter("lang IS NOT NULL")
    labels = labelled.selectExpr("doc_id", "string(lang) AS label")
    sample = sample_labelled(labelled, labels, max_docs, seed).filter(
        "length(text) > 0"
    )
    texts, label_names = collect_examples(sample, max_docs, max_bytes)
    return _fit(texts, label_names, hidden, steps, np.random.default_rng(seed))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each text's language and return `(doc_id, lang_pred, score, shares)`.

    `score` is the probability of the most likely language. `shares` maps every language to its
    probability averaged over all bytes, which reflects its proportion in a multilingual text.
    Texts with no letters get `und`, a score of 0 and null shares. The same applies to all texts
    if the model had no training data.
    """
    n_langs = len(model.languages)

    def predict(texts: Sequence[bytes]) -> list:
        return [
            list_array(np.arange(len(texts) + 1) * n_langs, model.shares(texts).ravel())
        ]

    shares = (
        apply_text_udf(predict, "shares array<double>")["shares"]
        if n_langs
        else F.lit(None)
    )
    shares = F.when(F.col("text").rlike(r"\p{L}"), shares.cast("array<double>"))
    languages = F.lit(list(model.languages)).cast("array<string>")
    top_language = F.get(
        languages, F.expr("int(array_position(shares, array_max(shares))) - 1")
    )
    return docs.select(F.expr(DOC_ID), shares.alias("shares")).select(
        "doc_id",
        F.coalesce(top_language, F.lit(UNDETERMINED)).alias("lang_pred"),
        F.expr("coalesce(array_max(shares), 0D) AS score"),
        F.map_from_arrays(languages, "shares").alias("shares"),
    )


def _chunk_texts(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return ASCII-lowercased texts as padded rows of `CHUNK_BYTES`, plus each row's text index."""
    padded = [text.lower() + _PADDING * (-len(text) % CHUNK_BYTES) for text in texts]
    text_indices, _ = ragged_indices(
        np.array([len(text) // CHUNK_BYTES for text in padded], np.int64)
    )
    return (
        np.frombuffer(b"".join(padded), np.uint8).reshape(-1, CHUNK_BYTES),
        text_indices,
    )


def _fit(
    texts: Sequence[bytes],
    label_names: Sequence[str],
    hidden: int,
    steps: int,
    rng: Generator,
) -> LanguageModel:
    languages, labels = np.unique(np.array(label_names, object), return_inverse=True)
    weights = new_layer(rng, EMBEDDING_DIM, hidden) | {
        "bytes": random_matrix(rng, 256, EMBEDDING_DIM),
        "output": random_matrix(rng, len(languages), 2 * hidden),
        "bias": np.zeros((len(languages), 1), np.float32),
    }
    model = LanguageModel(languages.tolist(), weights)
    chunks, text_indices = _chunk_texts(texts)
    offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
    optimiser = Adam(weights, 0.03, steps)
    for _ in range(steps if texts else 0):
        batch_indices = rng.integers(len(texts), size=TRAINING_BATCH_SIZE)
        byte_ids = chunks[
            rng.integers(offsets[batch_indices], offsets[batch_indices + 1])
        ].T
        optimiser.step(model.gradients(byte_ids, labels[batch_indices]))
    return model
