import random
from statistics import fmean

import pytest

from castnet.llm import queries
from castnet.llm.language import identify_languages, train_language_model
from castnet.llm.samples import collect_examples, sample_labelled
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    assign_fold,
    generate_text,
    read_parquet_rows,
)
from tests.support import collect_rows, collect_sorted_tuples

# Two synthetic languages that share an alphabet and differ only in letter order.
SYLLABLES = {"up": ("abc", "bcd", "cde"), "down": ("cba", "dcb", "edc")}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    labels = enumerate([*SYLLABLES] * 20)
    rows = [(n, generate_text(rng, 30, SYLLABLES[lang]), lang) for n, lang in labels]
    rows += [
        (50, None, "up"),
        (51, "", "mute"),
        (None, "abc", "up"),
        (52, "abc", None),
        rows[0],
    ]
    return train_language_model(make_documents_df(spark, rows, "lang"), steps=60)


def test_predictions_are_pooled_over_all_positions(spark, model):
    rng = random.Random(2)
    text = (
        generate_text(rng, 30_000, SYLLABLES["up"])
        + " "
        + generate_text(rng, 90_000, SYLLABLES["down"])
    )
    [row] = collect_rows(
        identify_languages(make_documents_df(spark, [(1, text)]), model)
    )
    assert (row["lang_pred"], row["score"]) == ("down", pytest.approx(0.75, abs=0.03))
    assert dict(row["shares"]) == pytest.approx(
        {"down": row["score"], "up": 1 - row["score"]}
    )


def test_handles_edge_case_rows(spark, model):
    actual = collect_rows(
        identify_languages(
            make_documents_df(spark, [*EDGE_CASE_ROWS, (1, "12 + 3 😀")]), model
        )
    )
    assert len(actual) == len(EDGE_CASE_ROWS) + 1
    undetermined = [
        (row["doc_id"], row["score"]) for row in actual if row["lang_pred"] == "und"
    ]
    assert sorted(undetermined, key=str) == [
        (1, 0),
        (900, 0),
        (901, 0),
        (902, 0),
        (None, 0),
    ]
    assert (
        sum(
            row["lang_pred"] in SYLLABLES and 0.5 <= row["score"] <= 1 for row in actual
        )
        == 8
    )


def test_handles_empty_input(spark, model):
    assert identify_languages(make_documents_df(spark, []), model).count() == 0
    untrained_model = train_language_model(make_documents_df(spark, [], "lang"))
    result_df = identify_languages(
        make_documents_df(spark, [(1, "a")]), untrained_model
    )
    assert collect_sorted_tuples(result_df) == [(1, "und", 0, None)]


def test_sample_is_class_balanced_and_respects_size_limits(spark):
    docs_df = make_documents_df(spark, [(n, f"{n:010}") for n in range(2000)])
    sample_df = sample_labelled(
        docs_df, docs_df.selectExpr("doc_id", "doc_id < 100 AS label"), max_docs=100
    )
    texts, labels = collect_examples(sample_df, max_docs=100, max_bytes=805)
    assert (sample_df.count(), len(texts)) == (100, 80)
    assert 25 < sum(labels) < 55


def test_query_is_accurate_on_held_out_documents(spark, corpus_dir):
    true_labels = {row["doc_id"]: row["lang"] for row in read_parquet_rows(corpus_dir)}
    actual = collect_sorted_tuples(queries.document_languages(spark, corpus_dir))
    assert [row[:2] for row in actual] == [
        (n, assign_fold(n, 4) == 2) for n in sorted(true_labels)
    ]
    assert (
        fmean(lang == true_labels[n] for n, held_out, lang, _ in actual if held_out)
        > 0.98
    )
