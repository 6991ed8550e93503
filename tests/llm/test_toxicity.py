import random
from collections import Counter

import pytest

from castnet.llm import queries
from castnet.llm.toxicity import WINDOW_WORDS, score_toxicity, train_toxicity_model
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    assign_fold,
    generate_text,
    read_parquet_rows,
)
from tests.support import collect_sorted_tuples

# Synthetic insults that share a stem and differ by suffix.
INSULTS = [f"Grzbl{vowel}{consonant}!" for vowel in "aeio" for consonant in "kmnst"]


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, toxic int").coalesce(1)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    toxic_flags = [int(n % 4 == 0) for n in range(200)]
    rows = [
        (
            n,
            f"{generate_text(rng, n % 70)} {rng.choice(INSULTS) * label} {generate_text(rng, n % 45)}",
        )
        for n, label in enumerate(toxic_flags)
    ]
    edge_case_labels = [
        (0, 1),
        (None, 1),
        (900, 1),
        (901, 0),
        (903, None),
        (904, 7),
        (9999, 1),
    ]
    labels = [*enumerate(toxic_flags), *edge_case_labels]
    return train_toxicity_model(
        make_documents_df(spark, rows + EDGE_CASE_ROWS),
        make_labels_df(spark, labels),
        steps=120,
    )


def test_detects_unseen_variant_regardless_of_position_and_text_length(spark, model):
    rng = random.Random(2)
    sizes = [
        (n_before, n_after)
        for n_before in range(2 * WINDOW_WORDS)
        for n_after in (0, 40)
    ]
    contexts = [
        [generate_text(rng, size) for size in pair] for pair in [*sizes, (200_000, 0)]
    ]
    rows = [
        (label, f"{prefix} {'GRZBLUMP' * label} {suffix}")
        for prefix, suffix in contexts
        for label in (0, 1)
    ]
    actual = collect_sorted_tuples(
        score_toxicity(make_documents_df(spark, rows), model)
    )
    assert Counter((label, score >= 0.5) for label, score in actual) == {
        (0, False): len(contexts),
        (1, True): len(contexts),
    }


def test_handles_edge_case_rows(spark, model):
    actual = collect_sorted_tuples(
        score_toxicity(make_documents_df(spark, EDGE_CASE_ROWS), model)
    )
    assert len(actual) == len(EDGE_CASE_ROWS) and all(
        0 <= score < 0.5 for _, score in actual
    )
    no_words_df = make_documents_df(spark, [(1, None), (2, "?")])
    assert collect_sorted_tuples(score_toxicity(no_words_df, model)) == [(1, 0), (2, 0)]


def test_handles_empty_input(spark, model):
    assert score_toxicity(make_documents_df(spark, []), model).count() == 0
    docs_df = make_documents_df(spark, [(1, INSULTS[0])])
    assert (
        score_toxicity(
            docs_df, train_toxicity_model(docs_df, make_labels_df(spark, []))
        )
        .first()
        .score
        < 0.5
    )


def test_query_is_accurate_on_held_out_documents(spark, data_set):
    data_dir = data_set("sf0.1")
    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_parquet_rows(data_dir, "labels")
    }
    actual = collect_sorted_tuples(queries.toxicity_scores(spark, data_dir))
    assert actual == [
        (n, assign_fold(n, 5) == 0, score, score >= 0.5) for n, _, score, _ in actual
    ]
    confusion_matrix = Counter(
        (true_labels.get(n), predicted)
        for n, held_out, _, predicted in actual
        if held_out
    )
    assert confusion_matrix[1, 1] > 10 * max(
        confusion_matrix[1, 0], confusion_matrix[0, 1]
    )
