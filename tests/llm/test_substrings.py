import random

import pytest

from castnet.llm import queries, substrings
from castnet.llm.blocks import Blocks
from castnet.llm.documents import ROW_KEY, TEXT_BYTES
from castnet.llm.statements import REPEATED_PASSAGES_SQL
from castnet.llm.substrings import remove_repeated_passages
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    apply_random_edits,
    generate_text,
    run_sql,
    split_words,
)
from tests.support import assert_rows_equal, collect_rows, collect_sorted_tuples


def brute_force(rows, window):
    def enumerate_windows(words):
        return enumerate(zip(*(words[offset:] for offset in range(window))))

    first_doc_by_phrase = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for _, phrase in enumerate_windows(split_words(text)):
            first_doc_by_phrase.setdefault(phrase, doc_id)
    for doc_id, text in rows:
        words = split_words(text)
        candidates = enumerate_windows([] if doc_id is None else words)
        duplicate_starts = [
            pos for pos, phrase in candidates if first_doc_by_phrase[phrase] < doc_id
        ]
        removed_positions = {
            pos + offset for pos in duplicate_starts for offset in range(window)
        }
        kept_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        yield {
            "doc_id": doc_id,
            "n_words": len(words),
            "n_removed": len(removed_positions),
            "kept_text": kept_text,
        }


@pytest.mark.parametrize("window", [1, 5])
def test_matches_brute_force_with_multiple_blocks_and_automata(
    small_blocks, monkeypatch, window
):
    monkeypatch.setattr(substrings, "AUTOMATON_BYTES", 300)
    rng = random.Random(window)
    passage = generate_text(rng, 30)
    original = generate_text(rng, 90)
    texts = [
        f"{generate_text(rng, 9)}\n{passage}  {generate_text(rng, 3)}"
        for _ in range(70)
    ]
    texts += [apply_random_edits(rng, original, rng.randrange(9)) for _ in range(40)]
    texts += [" ".join(original.split()[pos : pos + 14]) for pos in range(0, 90, 7)]
    texts += [" ".join(rng.choices("abC", k=rng.randrange(25))) for _ in range(60)]
    texts += ["la " * 200, "la " * 5, "la " * 4, original.upper()]
    rows = list(zip(rng.sample(range(-400, 400), len(texts)), texts))
    rows += [
        *EDGE_CASE_ROWS,
        (None, original),
        *((-999, f"{n} q w e r t y") for n in range(6)),
    ]
    rows += [(999, "q w e r t y"), (999, "q w e r t z")]
    result_df = remove_repeated_passages(make_documents_df(small_blocks, rows), window)
    assert_rows_equal(result_df.drop("removed"), brute_force(rows, window))


def test_matches_windows_against_original_input_and_keeps_intra_document_repeats(spark):
    rows = [(1, "a b c a b c"), (2, "x a b c y z"), (3, "c y z x y z")]
    actual = collect_rows(
        remove_repeated_passages(make_documents_df(spark, rows), 3).orderBy("doc_id")
    )
    assert [row["kept_text"] for row in actual] == ["a b c a b c", "x y z", "x y z"]
    assert actual[1]["removed"] == [{"first_word": 1, "end_word": 4}]


def test_long_text_is_not_truncated(spark):
    long_text = " ".join(map(str, range(150_000)))
    rows = [(1, long_text), (2, "new " + long_text[-13 * 7 :]), (3, long_text)]
    result_df = remove_repeated_passages(make_documents_df(spark, rows))
    assert collect_sorted_tuples(result_df, "doc_id", "n_removed") == [
        (1, 0),
        (2, 13),
        (3, 150_000),
    ]


@pytest.mark.parametrize("rows", [[], [(None, None)]])
def test_handles_empty_or_null_input(spark, rows):
    result_df = remove_repeated_passages(make_documents_df(spark, rows))
    assert_rows_equal(result_df.drop("removed"), brute_force(rows, 13))


def test_text_scan_and_shuffle_are_reused_across_all_three_passes(
    small_blocks, data_set, capsys
):
    result_df = queries.repeated_passages(small_blocks, data_set("sf0.001"))
    result_df.collect()
    result_df.explain()
    plan = capsys.readouterr().out.partition("Initial Plan")[0]
    assert [
        plan.count(operator)
        for operator in ("FileScan", "- Exchange", "ReusedExchange")
    ] == [1, 4, 2]


def test_identical_rows_are_deduplicated_in_blocks(small_blocks):
    rows = (
        [(7, "a b c d")] * 3000
        + [(None, None)] * 3000
        + [(n, f"{n} a b") for n in range(9)]
    )
    docs_df = make_documents_df(small_blocks, rows)
    assert (
        Blocks.deal(docs_df.selectExpr(ROW_KEY, f"{TEXT_BYTES} AS text")).rows.count()
        == 11
    )
    assert_rows_equal(
        remove_repeated_passages(docs_df, 2).drop("removed"), brute_force(rows, 2)
    )


def test_query_matches_reference_sql(spark, corpus_dir):
    expected = run_sql(corpus_dir, REPEATED_PASSAGES_SQL)
    assert_rows_equal(queries.repeated_passages(spark, corpus_dir), expected)
