"""Select documents similar to a target set by importance resampling (Xie et al., 2023).

Two bag-of-n-grams models over hashed features are fitted, one to the target and one to the raw
corpus. A document's importance weight is the ratio of its probabilities under the two models.
Adding Gumbel noise to the log weights and taking the top k gives a weighted sample of k documents
without replacement.

The features are unigrams and bigrams of words and of word shapes. Shapes encode case, punctuation
and immediate repetition, so these signals generalise to unseen words.
"""

import string
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from castnet.llm.arrays import (
    Batches,
    is_run_start,
    mix64,
    chunk_by_size,
    rolling_hashes,
)
from castnet.llm.documents import (
    DOC_ID,
    ROW_KEY,
    TEXT_BYTES,
    apply_text_udf,
    join_decisions,
)
from castnet.llm.samples import sample_labelled, uniform
from castnet.llm.words import TokenizedTexts
from castnet.operators.ordered import number_rows
from castnet.operators.reduce import summarize
from castnet.sources.scratch import stage

FAMILIES = 4
BUCKETS = 1 << 13
# Smoothing pseudocount added to a bucket's target count and its expected count under the raw model.
PRIOR_COUNT = 5
# Number of candidate quality thresholds per unit of asinh(log weight).
CUTS_PER_UNIT = 32

_BYTE_KINDS = (string.ascii_uppercase, string.digits, ".,", ";:!?", string.punctuation)
_KIND_OF_BYTE = np.array(
    [
        next((k for k, chars in enumerate(_BYTE_KINDS, 1) if chr(b) in chars), 0)
        for b in range(256)
    ],
    np.uint64,
)


def fit_importance(target: DataFrame, raw: DataFrame) -> np.ndarray:
    """Return each hashed feature's target-to-raw log probability ratio, using all rows of both."""
    target_counts = _count_features(target)
    raw_counts = _count_features(raw)
    expected = (
        raw_counts
        * target_counts.sum(axis=1, keepdims=True)
        / np.maximum(raw_counts.sum(axis=1), 1)[:, None]
    )
    return np.log((target_counts + PRIOR_COUNT) / (expected + PRIOR_COUNT))


def importance_weights(docs: DataFrame, log_ratios: np.ndarray) -> DataFrame:
    """Return `(doc_id, row_key, log_weight)`. Texts with no words get a log weight of 0."""

    def compute_log_weights(texts: Sequence[bytes]) -> list[np.ndarray]:
        families = zip(log_ratios, _extract_features(texts))
        return [
            sum(
                np.bincount(rows, ratios[buckets], len(texts))
                for ratios, (buckets, rows) in families
            )
        ]

    log_weight = apply_text_udf(compute_log_weights, "log_weight double")["log_weight"]
    return docs.select(expr(DOC_ID), expr(ROW_KEY), log_weight.alias("log_weight"))


def gumbel_top_k(weights: DataFrame, k: int, seed: int = 0) -> DataFrame:
    """Add each row's `rank` in a weighted random ordering and flag the top `k` as `selected`.

    The noise depends only on a row's id and text and on `seed`.
    """
    noisy = weights.withColumn(
        "key", expr(f"log_weight - ln(-ln({uniform(seed, 'row_key')}))")
    )
    ranked = number_rows(noisy, [], [desc("key"), "row_key"])
    return ranked.selectExpr(
        *weights.columns, "number AS rank", f"number <= {k} AS selected"
    )


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    k: int | None = None,
    max_docs: int = 20_000,
    seed: int = 0,
) -> DataFrame:
    """Score and sample documents, returning `(doc_id, row_key, log_weight, rank, selected)`.

    `labels (doc_id, quality)` holds labels of 0 or 1. The target is a sample of at most `max_docs`
    documents with quality 1; the raw corpus is all of `docs`. `k` defaults to the number of
    documents above the weight threshold that best separates the two classes, or to all documents
    if either class has no matching document.
    """
    labels = labels.selectExpr(DOC_ID, "int(quality) AS label").filter(
        "label IN (0, 1)"
    )
    target = sample_labelled(docs, labels.filter("label = 1"), max_docs, seed)
    weights = stage(importance_weights(docs, fit_importance(target, docs)))
    return gumbel_top_k(
        weights, _count_above_best_threshold(weights, labels) if k is None else k, seed
    )


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    k: int | None = None,
    max_docs: int = 20_000,
    seed: int = 0,
) -> DataFrame:
    """Filter `docs` to the rows selected by `classify_quality`, preserving all columns.

    If a row is selected, all its duplicates are kept too.
    """
    selected = classify_quality(docs, labels, k, max_docs, seed).filter("selected")
    return join_decisions(docs, selected.select("row_key").distinct()).select("row.*")


def _extract_features(
    texts: Sequence[bytes],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hash bucket and text index of every occurrence, one feature family at a time."""
    words = TokenizedTexts(texts)
    rows = words.owners()
    text_bytes = np.frombuffer(words.joined, np.uint8)
    lengths = words.ends - words.starts
    shapes = (np.minimum(lengths // 4, 3) * 2 + ~is_run_start(words.hashes, rows)).view(
        np.uint64
    )
    for positions in (words.starts, words.starts + lengths // 2, words.ends - 1):
        shapes = shapes << 3 | _KIND_OF_BYTE[text_bytes[positions]]
    bigram_starts = np.flatnonzero(rows[1:] == rows[:-1])
    for tokens in (words.hashes, mix64(shapes)):
        yield tokens.view(np.int64) & BUCKETS - 1, rows
        yield rolling_hashes(tokens, 2).view(np.int64)[
            bigram_starts
        ] & BUCKETS - 1, rows[bigram_starts]


def _count_features(docs: DataFrame) -> np.ndarray:
    def count_partition(batches: Batches) -> Batches:
        counts = np.zeros((FAMILIES, BUCKETS), np.int64)
        for batch in batches:
            for texts in chunk_by_size(batch["text"].to_pylist()):
                counts += [
                    np.bincount(buckets, minlength=BUCKETS)
                    for buckets, _ in _extract_features(texts)
                ]
        features = np.flatnonzero(counts)
        yield pa.record_batch({"feature": features, "times": counts.take(features)})

    partial_counts = docs.selectExpr(f"{TEXT_BYTES} AS text").mapInArrow(
        count_partition, "feature bigint, times bigint"
    )
    totals = summarize(partial_counts, ["feature"], times="sum(times)").toArrow()
    features, feature_counts = (column.to_numpy() for column in totals.columns)
    return np.bincount(features, feature_counts, FAMILIES * BUCKETS).reshape(
        FAMILIES, BUCKETS
    )


def _count_above_best_threshold(weights: DataFrame, labels: DataFrame) -> int:
    """Count the documents above the threshold that misclassifies the fewest labelled documents."""
    binned = weights.selectExpr(
        "doc_id", f"floor({CUTS_PER_UNIT} * asinh(log_weight)) AS level"
    )
    histogram = summarize(
        binned.join(labels, "doc_id"),
        ["level"],
        good="sum(label)",
        bad="sum(1 - label)",
    ).toArrow()
    bins, positives, negatives = (
        column.to_numpy() for column in histogram.sort_by("level").columns
    )
    gains = np.cumsum(negatives - positives)
    if not positives.any() or gains.max() <= 0:
        return weights.count()
    split_index = gains.argmax()
    next_bin = bins[min(split_index + 1, len(bins) - 1)]
    return binned.filter(f"level > {(bins[split_index] + next_bin) // 2}").count()
