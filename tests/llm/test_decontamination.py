import random
import re

import pytest

from castnet.llm import queries
from castnet.llm.decontamination import drop_contaminated, find_contamination
from castnet.llm.statements import BENCHMARK_CONTAMINATION_SQL
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    lowercase_ascii,
    generate_text,
    run_sql,
)
from tests.support import assert_rows_equal, collect_rows, collect_sorted_tuples


def split_normalized_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))


def brute_force(rows, items, window):
    for doc_id, text in rows:
        words = split_normalized_words(text)
        matched_positions = set()
        matched_ids = set()
        for item_id, item in items:
            item = split_normalized_words(item)
            size = min(window, len(item))
            ngrams = [
                item[pos : pos + size] for pos in range(len(item) - size + 1) if size
            ]
            for pos in range(len(words)):
                if words[pos : pos + size] in ngrams:
                    matched_positions.update(range(pos, pos + size))
                    matched_ids.add(item_id)
        item_ids = sorted(map(str, matched_ids - {None}))
        yield {
            "doc_id": doc_id,
            "n_words": len(words),
            "n_hit": len(matched_positions),
            "item_ids": item_ids,
        }


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id bigint, text string").coalesce(1)


@pytest.mark.parametrize("automaton_bytes", [1 << 20, 300])
def test_matches_brute_force_with_single_or_multiple_automata(
    cluster_like, automaton_bytes
):
    rng = random.Random(1)

    def make_text(length):
        words = rng.choices(["a", "B", "ab", "é", "7", "É"], k=length)
        return "".join(word + rng.choice([" ", ", ", "-", "_\n"]) for word in words)

    items = [(n, make_text(n)) for n in (2, 3, 9, 10, 20)]
    items += [(9, "same row"), (None, "an id"), (30, "?!"), (31, None), items[0]]
    rows = [(n, make_text(rng.randrange(80))) for n in range(60)] + EDGE_CASE_ROWS
    docs_df = make_documents_df(cluster_like, rows)
    benchmark_df = make_benchmark_df(cluster_like, items)
    expected = list(brute_force(rows, items, 4))
    result_df = find_contamination(
        docs_df, benchmark_df, window=4, automaton_bytes=automaton_bytes
    )
    assert_rows_equal(result_df.drop("spans"), expected)
    clean_df = drop_contaminated(
        docs_df, benchmark_df, window=4, automaton_bytes=automaton_bytes
    )
    assert clean_df.columns == docs_df.columns
    assert_rows_equal(
        clean_df.select("doc_id"), [row for row in expected if not row["n_hit"]]
    )


def test_span_offsets_index_original_text_in_long_documents(spark):
    text = (
        generate_text(random.Random(2), 300_000)
        + " 😀 «x» WHAT is\n2+2?! Then: It's FOUR."
    )
    benchmark_df = spark.createDataFrame(
        [("q1", "What is 2 + 2?", "it s four")],
        "item_id string, question string, answer string",
    )
    docs_df = make_documents_df(spark, [(1, text)])
    [row] = collect_rows(
        find_contamination(docs_df, benchmark_df, item_columns=["question", "answer"])
    )
    matched_texts = [text[span["start"] : span["end"]] for span in row["spans"]]
    assert matched_texts == ["WHAT is\n2+2", "It's FOUR"]
    assert (row["n_hit"], row["item_ids"]) == (7, ["q1"])


def test_handles_empty_input(spark):
    assert (
        find_contamination(
            make_documents_df(spark, []), make_benchmark_df(spark, [(1, "a")])
        ).count()
        == 0
    )
    result_df = find_contamination(
        make_documents_df(spark, [(1, "a b")]), make_benchmark_df(spark, [])
    )
    assert collect_sorted_tuples(result_df) == [(1, 2, 0, [], [])]


def test_query_matches_reference_sql(spark, corpus_dir):
    expected = run_sql(corpus_dir, BENCHMARK_CONTAMINATION_SQL)
    assert any(row["contaminated"] for row in expected)
    assert_rows_equal(queries.benchmark_contamination(spark, corpus_dir), expected)
