import math
import random
from collections import Counter
from dataclasses import replace
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql.functions import expr

from castnet.llm import context_mixing, contexts, queries
from castnet.llm.context_mixing import score_documents, train_context_mixer
from castnet.llm.unigrams import unigram_scores
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    assign_fold,
    lowercase_ascii,
    generate_text,
    read_parquet_rows,
    split_words,
)
from tests.support import assert_rows_equal, collect_rows, collect_sorted_tuples

CORPUS = [(n, generate_text(random.Random(n), n)) for n in range(150)] + EDGE_CASE_ROWS


def reference_unigram_scores(rows, is_training):
    tokenized_docs = [[*split_words(lowercase_ascii(text)), None] for _, text in rows]
    counts = Counter(
        t
        for row, tokens in zip(rows, tokenized_docs)
        if is_training(row[0])
        for t in tokens
    )
    total = counts.total()
    smoothed_total = total + 0.1 * (len(counts) + 1)
    for (doc_id, _), tokens in zip(rows, tokenized_docs):
        yield {
            "doc_id": doc_id,
            "held_out": not is_training(doc_id),
            "n_tokens": len(tokens),
            "n_known": sum(token in counts for token in tokens),
            "train_tokens": total,
            "base_score": sum(
                math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens
            ),
        }


@pytest.fixture(scope="module")
def model(spark):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(context_mixing, "GRAMS_PER_SHARD", 300)
        patch.setattr(contexts, "COUNTS_PER_BUCKET", 1000)
        return train_context_mixer(make_documents_df(spark, CORPUS))


def get_bit_counts(model, ngrams):
    requests = contexts.build_count_requests(ngrams, model.orders, block=0, buckets=3)
    requests_df = model.counts.sparkSession.createDataFrame(requests)
    counts_df = contexts.answer(requests_df, model.counts, buckets=3)
    return contexts.BitCounts(ngrams, model.orders, counts_df.toArrow())


def reference_bit_contexts(text, orders):
    """For each input bit, yield a list with one (byte context, bit prefix, bit) tuple per order."""
    padded = b"\n" * max(orders) + text.encode() + b"\n"
    for pos in range(max(orders), len(padded)):
        bits = f"{padded[pos]:08b}"
        for bit_index in range(8):
            yield [
                (padded[pos - order : pos], bits[:bit_index], bits[bit_index] == "1")
                for order in orders
            ]


@pytest.mark.parametrize("orders", [(1, 2, 3, 4), (0, 7)])
def test_context_counts_do_not_collide_and_are_zero_when_unseen(small_blocks, orders):
    # Random characters produce many distinct contexts from a small synthetic corpus.
    rng = random.Random(7)
    texts = [
        "".join(rng.choices("abcdefghij0123456789+/\0é", k=50)) for _ in range(400)
    ]
    bit_contexts = [list(reference_bit_contexts(text, orders)) for text in texts]
    counts = Counter(
        event for bits in bit_contexts[:350] for events in bits for event in events
    )

    def compute_bit_cost(events):
        neg_log_odds = fmean(
            math.log(
                (counts[context, prefix, not bit] + 0.3)
                / (counts[context, prefix, bit] + 0.3)
            )
            for context, prefix, bit in events
        )
        return math.log2(1 + math.exp(neg_log_odds))

    rows = list(enumerate(texts))
    trained_model = train_context_mixer(
        make_documents_df(small_blocks, rows[:350]), orders
    )
    # With uniform weights, no refinement and texts too short to adapt to, only the counts matter.
    weights = np.full_like(trained_model.weights, 1 / len(orders))
    uniform_model = replace(
        trained_model, weights=weights, refiner=np.zeros_like(trained_model.refiner)
    )
    eval_rows = rows[300:] + rows[-1:] * 50
    actual = collect_sorted_tuples(
        score_documents(make_documents_df(small_blocks, eval_rows), uniform_model),
        "doc_id",
        "bits",
    )
    assert actual == [
        (n, pytest.approx(sum(map(compute_bit_cost, bit_contexts[n])), rel=1e-5))
        for n, _ in eval_rows
    ]


def test_each_corpus_bit_is_counted_once_per_order(model):
    n_bytes = sum(len(" ".join(split_words(text)).encode()) + 1 for _, text in CORPUS)
    assert model.counts.selectExpr("8 * sum(times)").first()[0] == 8 * n_bytes * len(
        model.orders
    )


@pytest.mark.parametrize("context", [b"tu renka", b"\x00\xff-unseen"])
def test_next_byte_probabilities_sum_to_one(model, context):
    history = context[-max(model.orders) :]
    ngrams = [int.from_bytes(history + bytes([byte]), "little") for byte in range(256)]
    ngrams = np.array(ngrams, np.uint64)
    log_odds = model.predict(ngrams, get_bit_counts(model, ngrams)).refined
    assert (1 / (1 + np.exp(-log_odds))).prod(axis=1).sum() == pytest.approx(
        1, abs=1e-4
    )


def test_batched_scoring_matches_sequential_scoring(model):
    texts = [generate_text(random.Random(-n), n).encode() for n in (0, 3, 200, 40)] + [
        b"zq " * 300
    ]
    counts = get_bit_counts(model, model.distinct_grams(texts))
    for text, bits in zip(texts, model.costs(texts, counts)[1]):
        ngrams = model.grams([chunk for _, chunk in model.pieces([text])])
        weights = np.eye(len(model.orders) + 1)[-1]
        squared_grad_sum = 0
        expected = 0
        for start in range(0, len(ngrams), context_mixing.STEP_BYTES):
            prediction = model.predict(
                ngrams[start : start + context_mixing.STEP_BYTES], counts
            )
            inputs = np.array([*prediction.inputs, prediction.refined], float).reshape(
                len(weights), -1
            )
            probabilities = 1 / (1 + np.exp(-weights @ inputs))
            expected -= np.log2(probabilities).sum()
            gradient = inputs @ (1 - probabilities)
            squared_grad_sum += gradient**2
            weights += (
                context_mixing.ADAPTATION_RATE
                * gradient
                / np.sqrt(squared_grad_sum + 1e3)
            )
        assert bits == pytest.approx(expected, rel=1e-3)


def test_in_distribution_text_costs_fewer_bits_and_long_text_is_not_truncated(
    spark, model
):
    rng = random.Random(-1)
    text = generate_text(rng, 200)
    texts = [
        text,
        text.upper().replace(" ", "\n "),
        text[::-1],
        generate_text(rng, 200_000),
    ]
    rows = list(enumerate(texts))
    actual = collect_rows(
        score_documents(make_documents_df(spark, rows + EDGE_CASE_ROWS), model)
    )
    assert len(actual) == len(rows + EDGE_CASE_ROWS)
    for row in actual:
        assert 10 ** (row["score"] / row["n_bytes"]) == pytest.approx(
            2 ** -row["bits_per_byte"]
        )
    original_row, uppercase_row, reversed_row, long_row = (
        next(r for r in actual if r["doc_id"] == n) for n, _ in rows
    )
    assert original_row["bits"] == pytest.approx(uppercase_row["bits"])
    assert original_row["bits_per_byte"] < 2 < 6 < reversed_row["bits_per_byte"]
    assert long_row["n_bytes"] == len(rows[3][1]) + 1
    assert long_row["bits_per_byte"] == pytest.approx(
        original_row["bits_per_byte"], rel=0.1
    )


def test_handles_empty_input(spark, model):
    empty_df = make_documents_df(spark, [])
    assert score_documents(empty_df, model).count() == 0
    assert unigram_scores(empty_df, expr("true")).count() == 0
    untrained_model = train_context_mixer(empty_df)
    result_df = score_documents(make_documents_df(spark, [(1, "abc")]), untrained_model)
    assert collect_sorted_tuples(result_df, "bits") == [(pytest.approx(32),)]


@pytest.mark.parametrize("below", [100, -(2**63)])
def test_unigram_scores_match_reference_across_blocks(small_blocks, below):
    result_df = unigram_scores(
        make_documents_df(small_blocks, CORPUS), expr(f"doc_id < {below}L")
    )
    expected = reference_unigram_scores(
        CORPUS, lambda doc_id: doc_id is not None and doc_id < below
    )
    assert_rows_equal(
        result_df.selectExpr("row_key.doc_id", "* EXCEPT (row_key)"), expected
    )


def test_query_matches_unigram_reference_and_generalizes_to_held_out_documents(
    spark, corpus_dir
):
    rows = [(row["doc_id"], row["text"]) for row in read_parquet_rows(corpus_dir)]
    result_df = spark.createDataFrame(
        queries.language_model_scores(spark, corpus_dir).toArrow()
    )
    expected = reference_unigram_scores(
        rows, lambda doc_id: assign_fold(doc_id, 10) != 0
    )
    assert_rows_equal(result_df.drop("score", "bits_per_byte"), expected)
    assert (
        fmean(
            row["bits_per_byte"] for row in collect_rows(result_df) if row["held_out"]
        )
        < 2.5
    )
