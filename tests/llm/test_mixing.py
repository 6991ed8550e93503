import math
import random
import re
from collections import Counter
from itertools import cycle

import pytest

from castnet.llm import queries
from castnet.llm.mixing import mix_sources, plan_mixture
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    read_parquet_rows,
    split_words,
)
from tests.naive.basics import group_by
from tests.support import assert_rows_equal, collect_rows, collect_sorted_tuples


def redistribute_budget(sizes, weights, budget, max_copies):
    targets, remaining_budget = {}, budget * sum(sizes.values())
    while pending_weights := {
        source: weights[source] for source in sizes.keys() - targets
    }:
        shares = {
            source: remaining_budget * weight / sum(pending_weights.values())
            for source, weight in pending_weights.items()
        }
        capped = {
            name: max_copies * sizes[name]
            for name in pending_weights
            if shares[name] > max_copies * sizes[name]
        }
        targets |= capped or shares
        remaining_budget -= sum(capped.values())
    return targets


def expected_targets(rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle((3, 1, 2)))
    )
    targets = redistribute_budget(sizes, weights, 1.5, 2)
    return [
        {"doc_id": doc_id, "source": source, "size": len(split_words(text))}
        | {"source_size": sizes[source], "target": targets[source]}
        for doc_id, text, source in rows
    ]


@pytest.fixture(scope="module")
def skewed_rows():
    rng = random.Random(1)
    sources = ["hot"] * 6 + ["B", "a", "é", "", None]
    sizes = (int(rng.lognormvariate(4, 1)) for _ in range(900))
    rows = [(n, "w " * size, rng.choice(sources)) for n, size in enumerate(sizes)]
    rows += [(*row, "odd") for row in EDGE_CASE_ROWS]
    return [*rows, (1000, " ", "mute"), (1001, "w " * 200_000, "long")]


def test_exponentially_tilted_rates_meet_targets_and_determine_copy_counts(
    cluster_like, skewed_rows
):
    plan_df = plan_mixture(
        make_documents_df(cluster_like, skewed_rows, "source"), (3, 1, 2), 1.5
    )
    assert_rows_equal(plan_df.drop("rate", "copies"), expected_targets(skewed_rows))
    for rows in group_by(collect_rows(plan_df), lambda row: row["source"]).values():
        target = rows[0]["target"]
        assert sum(row["size"] * row["rate"] for row in rows) == pytest.approx(
            target, abs=0.01
        )
        assert all(
            math.floor(r["rate"]) <= r["copies"] <= math.ceil(r["rate"]) <= 2
            for r in rows
        )
        abs_error = abs(sum(row["size"] * row["copies"] for row in rows) - target)
        assert abs_error <= (
            0.01 * target if len(rows) > 50 else max(row["size"] for row in rows)
        )
        if len(rows) > 50:
            uncapped = [row for row in rows if row["size"] > 30 and row["rate"] < 2]
            tilts = [math.log(row["rate"]) / row["size"] for row in uncapped]
            assert tilts == pytest.approx(tilts[:1] * len(tilts), rel=0.05)


def test_mixing_replicates_rows_as_planned_regardless_of_partitioning(
    spark, skewed_rows
):
    weights = {"hot": 1, None: 1, "odd": 1}
    plan_df = plan_mixture(
        make_documents_df(spark, skewed_rows, "source"), weights, 0.1, max_copies=3
    )
    docs_df = make_documents_df(spark, skewed_rows[::-1], "source").repartition(5)
    mixed_df = mix_sources(docs_df, weights, 0.1, max_copies=3)
    assert mixed_df.columns == docs_df.columns
    expected = [row for row in collect_rows(plan_df) for _ in range(row["copies"])]
    assert_rows_equal(mixed_df.select("doc_id", "source"), expected)
    assert {row["source"] for row in expected if row["size"]} == set(weights)


def test_mixing_uses_no_python_udfs_and_handles_empty_input(spark, capsys):
    mixed_df = mix_sources(make_documents_df(spark, [], "source"), [1])
    mixed_df.explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)
    assert mixed_df.count() == 0


def test_oversized_budget_caps_every_source_at_max_copies(spark):
    docs_df = make_documents_df(spark, [(1, "a b", "x"), (2, "c", "y")], "source")
    plan_df = plan_mixture(docs_df, [1, 5], budget=9, max_copies=1)
    assert collect_sorted_tuples(plan_df, "doc_id", "target", "copies") == [
        (1, 2.0, 1),
        (2, 1.0, 1),
    ]


def test_rejects_negative_weights(spark):
    with pytest.raises(ValueError, match="cannot be negative"):
        plan_mixture(make_documents_df(spark, [], "source"), [1, -1])


def test_query_meets_source_targets(spark, corpus_dir):
    rows = [
        (row["doc_id"], row["text"], row["source"])
        for row in read_parquet_rows(corpus_dir)
    ]
    result_df = queries.source_mixture(spark, corpus_dir)
    assert_rows_equal(
        result_df.select("doc_id", "size", "source_size", "target"),
        expected_targets(rows),
    )
    for _, target, sampled_size in collect_sorted_tuples(
        result_df.groupBy("source_size", "target").sum("taken")
    ):
        assert sampled_size == pytest.approx(target, rel=0.03)
