import math
import random
from collections import Counter

import pytest

from castnet.llm import quality, queries
from castnet.llm.documents import ROW_KEY
from castnet.llm.quality import classify_quality, drop_low_quality, gumbel_top_k
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    read_parquet_rows,
)
from tests.support import assert_rows_equal, collect_sorted_tuples


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, quality int").coalesce(1)


def test_importance_weights_are_target_to_raw_log_ratios(spark):
    def extract_features(text):
        families = enumerate(quality._extract_features([(text or "").encode()]))
        return [
            (family, bucket) for family, (buckets, _) in families for bucket in buckets
        ]

    rows = [
        (n, generate_text(random.Random(n), n) + "!" * (n % 3)) for n in range(60)
    ] + EDGE_CASE_ROWS
    corpora = rows[::3], rows
    target_counts, raw_counts = (
        Counter(f for _, text in corpus for f in extract_features(text))
        for corpus in corpora
    )
    target_totals, raw_totals = (
        Counter(family for family, _ in c.elements())
        for c in (target_counts, raw_counts)
    )

    def compute_log_ratio(feature):
        expected_count = (
            raw_counts[feature] * target_totals[feature[0]] / raw_totals[feature[0]]
        )
        return math.log(
            (target_counts[feature] + quality.PRIOR_COUNT)
            / (expected_count + quality.PRIOR_COUNT)
        )

    log_ratios = quality.fit_importance(
        *(make_documents_df(spark, corpus) for corpus in corpora)
    )
    weights_df = quality.importance_weights(make_documents_df(spark, rows), log_ratios)
    expected = [
        {"doc_id": n, "log_weight": sum(map(compute_log_ratio, extract_features(t)))}
        for n, t in rows
    ]
    assert_rows_equal(weights_df.drop("row_key"), expected)


def test_sampling_follows_weights_regardless_of_partitioning(cluster_like):
    docs_df = cluster_like.range(40_000).selectExpr("id AS doc_id", "'' AS text")
    weights_df = docs_df.selectExpr(
        "doc_id", ROW_KEY, "ln(1 + 2 * (doc_id % 2)) AS log_weight"
    )
    sample = collect_sorted_tuples(
        gumbel_top_k(weights_df, 1000).filter("selected"), "doc_id"
    )
    assert len(sample) == 1000
    assert sum(doc_id % 2 for doc_id, in sample) == pytest.approx(750, abs=45)
    resampled_df = gumbel_top_k(weights_df.repartition(3), 1000)
    assert collect_sorted_tuples(resampled_df.filter("selected"), "doc_id") == sample


def test_drops_unlabelled_low_quality_text_and_keeps_prose_of_any_length(spark):
    rng = random.Random(1)
    # Synthetic low-quality text: all caps, symbol noise and a repeated substring.
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", "$$$ "),
        lambda text: text[:5] * 60,
    ]
    rows = [(n, generate_text(rng, 1 + n % 90)) for n in range(300)] + [
        (301, generate_text(rng, 20_000))
    ]
    low_quality_rows = [
        (n, corruptions[n % 3]("kalo " + generate_text(rng, 60)))
        for n in range(400, 490)
    ]
    labels = [(n, int(n < 400)) for n, _ in rows + low_quality_rows if n % 2 == 0]
    labels += [(None, 1), (1, None), (0, 1)]
    rows += [(900, None), (901, ""), (None, "ka lo"), rows[7]]
    docs_df = make_documents_df(spark, rows + low_quality_rows)
    filtered_df = drop_low_quality(docs_df, make_labels_df(spark, labels))
    assert filtered_df.columns == docs_df.columns
    assert_rows_equal(
        filtered_df.select("doc_id", "text"),
        [{"doc_id": n, "text": text} for n, text in rows],
    )


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS])
def test_selects_all_documents_when_labels_are_empty(spark, rows):
    result_df = classify_quality(
        make_documents_df(spark, rows), make_labels_df(spark, [])
    )
    assert collect_sorted_tuples(result_df, "rank", "selected") == [
        (n + 1, True) for n in range(len(rows))
    ]


def test_classifier_is_accurate_on_held_out_documents(spark, corpus_dir):
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_parquet_rows(corpus_dir, "labels")
    }
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    train_labels_df = make_labels_df(
        spark, [(n, label) for n, label in true_labels.items() if n % 2]
    )
    for result_df in (
        classify_quality(docs_df, train_labels_df),
        queries.quality_selection(spark, corpus_dir),
    ):
        selected = dict(collect_sorted_tuples(result_df, "doc_id", "selected"))
        assert (
            sum(selected[n] != label for n, label in true_labels.items() if n % 2 == 0)
            <= 2
        )
