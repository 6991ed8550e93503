"""A bit-level language model based on logistic context mixing (Mahoney, 2005).

- Each context order has a predictor that keeps exact bit counts, conditioned on the preceding
  `order` bytes and the bit prefix of the current byte.
- A mixer computes a weighted sum of the predictors' log-odds. The weight set is selected by the
  bit's position in its byte and by the frequency of the longest context.
- An adaptive probability map (APM) refines the result, conditioned on the bit prefix.
- During scoring, the weights adapt online to the part of the document processed so far.

Predictions depend only on an n-gram: a byte and the few bytes before it. Training therefore runs
on n-gram counts aggregated over the whole corpus, and scoring looks up each n-gram only once.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from castnet.llm.arrays import (
    LOW_BYTE_MASKS,
    Batches,
    distinct,
    eight_byte_view,
    factorize,
    sizes_to_offsets,
    chunk_by_size,
    sum_by_key,
)
from castnet.llm.blocks import Blocks, expand_repeats
from castnet.llm.contexts import (
    REQUEST_SCHEMA,
    BitCounts,
    answer,
    build_count_requests,
    choose_bucket_count,
    count_contexts,
)
from castnet.llm.documents import ROW_KEY, TEXT_BYTES
from castnet.operators.reduce import summarize
from castnet.sources.scratch import stage

GRAMS_PER_SHARD = 1 << 19
GRAMS_PER_STEP = 512
GRAMS_PER_LOOKUP = 4096
# During scoring, the weights are updated every STEP_BYTES and reset every CHUNK_BYTES.
STEP_BYTES = 128
CHUNK_BYTES = 1 << 19
TRAINING_RATE = 0.05
ADAPTATION_RATE = 0.03
PRIOR_COUNT = 0.3
CONFIDENCE_LEVELS = 8
MAP_KNOTS = 25

_END = b"\n"
_ROW_KEY_TYPE = pa.struct({"doc_id": pa.int64(), "text_hash": pa.int64()})
# Indexed by byte and bit position (MSB first): the bit, and its preceding bits with a leading 1.
_BITS = np.arange(256)[:, None] >> np.arange(7, -1, -1) & 1
_BIT_PREFIXES = (np.arange(256)[:, None] + 256) >> np.arange(8, 0, -1)
_SIGNS = np.float32(2 * _BITS - 1)


@dataclass(frozen=True)
class ContextMixer:
    """A model made of the predictors' `counts`, mixer `weights` by order and gate, and the APM.

    For each bit prefix, `refiner` holds log-odds corrections at integer knots centered on 0.
    Tasks receive the model without its counts table and use `BitCounts` for their own n-grams.
    """

    orders: tuple[int, ...]
    counts: DataFrame | None = None
    weights: np.ndarray | None = None
    refiner: np.ndarray | None = None

    def pieces(self, texts: Sequence[bytes]) -> list[tuple[int, np.ndarray]]:
        """Normalize and split texts into `(text index, chunk)` pairs, with 8 bytes per n-gram."""
        chunks, max_order = [], max(self.orders)
        for text_index, text in enumerate(texts):
            padded = (
                _END * max_order
                + b" ".join(text.lower().split())
                + _END
                + bytes(7 - max_order)
            )
            view = eight_byte_view(padded)
            for start in range(0, len(view), CHUNK_BYTES):
                chunks.append((text_index, view[start : start + CHUNK_BYTES]))
        return chunks

    def grams(self, chunks: Sequence[np.ndarray]) -> np.ndarray:
        return np.concatenate(chunks) & LOW_BYTE_MASKS[max(self.orders) + 1]

    def distinct_grams(self, texts: Sequence[bytes]) -> np.ndarray:
        batches = chunk_by_size([chunk for _, chunk in self.pieces(texts)], 1 << 22)
        return distinct(
            np.concatenate([distinct(self.grams(batch)) for batch in batches])
        )

    def predict(
        self, grams: np.ndarray, counts: BitCounts, counted: int = 0
    ) -> "_Prediction":
        """Predict each n-gram's last byte. Training passes `counted=1` for leave-one-out counts."""
        inputs = []
        for matches, mismatches in counts.of(grams):
            matches = matches - np.float32(counted)
            inputs.append(np.log((matches + PRIOR_COUNT) / (mismatches + PRIOR_COUNT)))
        levels = np.minimum(
            np.ceil(np.log1p(matches + mismatches)), CONFIDENCE_LEVELS - 1
        )
        gates = levels.astype(np.int64) * 8 + np.arange(8)
        mixed = sum(
            weights.take(gates) * logits
            for weights, logits in zip(self.weights, inputs)
        )

        last_bytes = self._last_bytes(grams)
        signs = _SIGNS.take(last_bytes, axis=0)
        position = np.clip(signs * mixed + MAP_KNOTS // 2, 0, MAP_KNOTS - 1.001)
        knots = _BIT_PREFIXES.take(last_bytes, axis=0) * MAP_KNOTS + position.astype(
            np.int64
        )
        upper = signs * (position - np.floor(position))
        lower = signs - upper
        refined = (
            mixed
            + lower * self.refiner.take(knots)
            + upper * self.refiner.take(knots + 1)
        )
        return _Prediction(inputs, gates, mixed, knots, lower, upper, refined)

    def costs(
        self, texts: Sequence[bytes], counts: BitCounts
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's normalized length in bytes and its encoding cost in bits."""
        text_indices, chunks = zip(*self.pieces(texts))
        bits = [
            self._adaptive_costs(batch, counts)
            for batch in chunk_by_size(chunks, 1 << 20)
        ]
        sizes = np.bincount(text_indices, list(map(len, chunks))).astype(np.int64)
        return sizes, np.bincount(text_indices, np.concatenate(bits))

    def _adaptive_costs(
        self, chunks: Sequence[np.ndarray], counts: BitCounts
    ) -> np.ndarray:
        """Score all chunks in one vectorized pass, adapting the weights per chunk with AdaGrad."""
        grams, codes = factorize(self.grams(chunks))
        # Inputs and refined log-odds by n-gram and bit. The last row is zero-cost padding.
        table = np.zeros((len(grams) + 1, 8, len(self.orders) + 1), np.float32)
        table[-1, :, -1] = 80
        for start in range(0, len(grams), GRAMS_PER_LOOKUP):
            pred = self.predict(grams[start : start + GRAMS_PER_LOOKUP], counts)
            np.stack(
                [*pred.inputs, pred.refined],
                axis=2,
                out=table[start:][: len(pred.mixed)],
            )

        sizes = np.array(list(map(len, chunks)))
        pad_positions = np.repeat(np.cumsum(sizes), -sizes % STEP_BYTES)
        codes = np.insert(codes, pad_positions, len(grams)).reshape(-1, STEP_BYTES)
        steps = -(-sizes // STEP_BYTES)
        order = np.argsort(-steps)
        offsets = sizes_to_offsets(steps)[order]
        weights, grad_sq_sum = np.zeros((2, len(chunks), table.shape[2]), np.float32)
        weights[:, -1] = 1
        nats = np.zeros(len(chunks))
        for step in range(steps.max()):
            n_active = np.count_nonzero(steps > step)
            inputs = table.take(codes[offsets[:n_active] + step], axis=0)
            inputs = inputs.reshape(n_active, 8 * STEP_BYTES, -1)
            odds = np.exp(np.clip(inputs @ -weights[:n_active, :, None], -40, 40))
            nats[order[:n_active]] += np.log1p(odds).sum(axis=(1, 2))
            grad = ((odds / (1 + odds)).mT @ inputs)[:, 0]
            grad_sq_sum[:n_active] += grad**2
            weights[:n_active] += (
                ADAPTATION_RATE * grad / np.sqrt(grad_sq_sum[:n_active] + 1e3)
            )
        return nats / math.log(2)

    def _last_bytes(self, grams: np.ndarray) -> np.ndarray:
        return (grams >> np.uint64(8 * max(self.orders))).view(np.int64)


@dataclass(frozen=True)
class _Prediction:
    """Log-odds of the observed bits after each stage, and the parameters that produced them."""

    inputs: list[np.ndarray]
    gates: np.ndarray
    mixed: np.ndarray
    knots: np.ndarray
    lower: np.ndarray
    upper: np.ndarray
    refined: np.ndarray

    def ascent(self, sample_weights: np.ndarray) -> np.ndarray:
        """Return the gradient of each stage's own log-likelihood: mixer weights, then refiner."""

        def scatter_add(
            indices: np.ndarray, values: np.ndarray, size: int
        ) -> np.ndarray:
            return np.bincount(indices.ravel(), values.ravel(), size)

        mixer_error, refiner_error = (
            sample_weights * (1 - np.tanh(z / 2)) / 2
            for z in (self.mixed, self.refined)
        )
        mixer_grads = [
            scatter_add(self.gates, mixer_error * x, 8 * CONFIDENCE_LEVELS)
            for x in self.inputs
        ]
        lower_grad = scatter_add(
            self.knots, refiner_error * self.lower, 256 * MAP_KNOTS
        )
        upper_grad = scatter_add(
            self.knots + 1, refiner_error * self.upper, 256 * MAP_KNOTS
        )
        return np.concatenate([*mixer_grads, lower_grad + upper_grad])


def train_context_mixer(
    docs: DataFrame, orders: Sequence[int] = (1, 2, 3, 4)
) -> ContextMixer:
    """Train a model on every byte of `docs`. `orders` are context lengths in bytes, up to 7.

    The model consists of a few thousand weights and a partitioned table with one row per observed
    (context, next byte) pair. The mixer and refiner are trained online on each shard of n-grams,
    and the parameters are then averaged. If `docs` is empty, every byte costs eight bits.
    """
    if not 0 <= min(orders) <= max(orders) <= 7:
        raise ValueError("Orders go from 0 to 7")
    weights = np.full((len(orders), 8 * CONFIDENCE_LEVELS), 1 / len(orders), np.float32)
    refiner = np.zeros(256 * MAP_KNOTS, np.float32)
    model = ContextMixer(tuple(sorted(orders)), None, weights, refiner)
    partial_counts = docs.selectExpr(f"{TEXT_BYTES} AS text").mapInArrow(
        partial(_count_grams, model), "gram bigint, times bigint"
    )
    grams = stage(summarize(partial_counts, ["gram"], times="sum(times)"))
    counts = count_contexts(grams, model.orders)
    shard_count = grams.count() // GRAMS_PER_SHARD + 1
    shards = grams.selectExpr(f"int(pmod(xxhash64(gram), {shard_count})) AS block", "*")
    shards = shards.groupBy("block")
    buckets = choose_bucket_count(counts, shard_count)

    requests = shards.applyInArrow(
        lambda shard: _request_shard_counts(model, buckets, shard), REQUEST_SCHEMA
    )
    shard_params = shards.cogroup(
        answer(requests, counts, buckets).groupBy("block")
    ).applyInArrow(
        lambda shard, answers: _fit_shard(model, shard, answers),
        "at bigint, value float",
    )
    means = summarize(shard_params, ["at"], value="avg(value)").toArrow()
    parameters = np.append(weights, refiner)
    parameters[means["at"].to_numpy()] = means["value"].to_numpy()
    weights, refiner = (
        parameters[: weights.size].reshape(weights.shape),
        parameters[weights.size :],
    )
    return replace(model, counts=counts, weights=weights, refiner=refiner)


def score_documents(docs: DataFrame, model: ContextMixer) -> DataFrame:
    """Return `(doc_id, n_bytes, bits, bits_per_byte, score, row_key)` for each document.

    `score` is the log10 probability. Texts are normalized by lowercasing A-Z, joining words with
    single spaces and appending an end marker, so an empty text has one byte. Each row is scored
    independently of the others.
    """
    blocks = Blocks.deal(docs.select(expr(ROW_KEY), expr(f"{TEXT_BYTES} AS text")))
    mixer = replace(model, counts=None)
    buckets = choose_bucket_count(model.counts, blocks.count)
    requests = blocks.map(
        partial(_request_block_counts, mixer, buckets), REQUEST_SCHEMA
    )
    scored = blocks.map(
        partial(_score_block, mixer),
        "row_key struct<doc_id: bigint, text_hash: bigint>, n_bytes bigint, bits double, "
        "repeats bigint",
        answer(requests, model.counts, buckets),
    )
    return expand_repeats(scored).selectExpr(
        "row_key.doc_id",
        "n_bytes",
        "bits",
        "bits / n_bytes AS bits_per_byte",
        "-bits * log10(2) AS score",
        "row_key",
    )


def _count_grams(model: ContextMixer, batches: Batches) -> Batches:
    def merge_pending_counts() -> pa.RecordBatch:
        grams, counts = sum_by_key(*map(np.concatenate, zip(*pending)))
        return pa.record_batch([grams.view(np.int64), counts], names=["gram", "times"])

    pending = []
    for batch in batches:
        for texts in chunk_by_size(batch["text"].to_pylist(), 1 << 21):
            for chunks in chunk_by_size(
                [chunk for _, chunk in model.pieces(texts)], 1 << 22
            ):
                pending.append(np.unique(model.grams(chunks), return_counts=True))
                if sum(len(grams) for grams, _ in pending) > 4 * GRAMS_PER_SHARD:
                    yield merge_pending_counts()
                    pending.clear()
    if pending:
        yield merge_pending_counts()


def _request_block_counts(
    model: ContextMixer, buckets: int, docs: pa.Table
) -> pa.Table:
    grams = model.distinct_grams(docs["text"].to_pylist())
    return build_count_requests(grams, model.orders, docs["block"][0].as_py(), buckets)


def _score_block(model: ContextMixer, docs: pa.Table, answers: pa.Table) -> pa.Table:
    texts = docs["text"].to_pylist()
    counts = BitCounts(model.distinct_grams(texts), model.orders, answers)
    sizes, bits = zip(
        *(model.costs(batch, counts) for batch in chunk_by_size(texts, 1 << 20))
    )
    return pa.table(
        {
            "row_key": docs["row_key"].cast(_ROW_KEY_TYPE),
            "n_bytes": np.concatenate(sizes),
            "bits": np.concatenate(bits),
            "repeats": docs["repeats"],
        }
    )


def _request_shard_counts(
    model: ContextMixer, buckets: int, shard: pa.Table
) -> pa.Table:
    grams = shard["gram"].to_numpy().view(np.uint64)
    return build_count_requests(grams, model.orders, shard["block"][0].as_py(), buckets)


def _fit_shard(model: ContextMixer, shard: pa.Table, answers: pa.Table) -> pa.Table:
    """Run one online AdaGrad pass over a shard, sampling frequent n-grams more often."""
    shard = shard.sort_by("gram")
    grams = shard["gram"].to_numpy().view(np.uint64)
    frequencies = shard["times"].to_numpy()
    counts = BitCounts(grams, model.orders, answers)
    repeats = np.ceil(frequencies / frequencies.mean()).astype(np.int64)
    sample_weights = np.float32(frequencies / frequencies.mean() / repeats)[:, None]
    sample_indices = np.random.default_rng(0).permutation(
        np.repeat(np.arange(len(grams)), repeats)
    )

    parameters = np.append(model.weights, model.refiner)
    weights, refiner = np.split(parameters, [model.weights.size])
    model = replace(
        model, weights=weights.reshape(model.weights.shape), refiner=refiner
    )
    grad_sq_sum = np.ones(len(parameters))
    for start in range(0, len(sample_indices), GRAMS_PER_STEP):
        batch = sample_indices[start : start + GRAMS_PER_STEP]
        grad = model.predict(grams[batch], counts, counted=1).ascent(
            sample_weights[batch]
        )
        grad_sq_sum += grad**2
        parameters += TRAINING_RATE * grad / np.sqrt(grad_sq_sum)
    return pa.table({"at": np.arange(len(parameters)), "value": parameters})
