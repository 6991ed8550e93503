import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from castnet.llm import jaccard, queries
from castnet.llm.jaccard import drop_near_duplicates, jaccard_join
from castnet.llm.prefixes import Similarity
from castnet.llm.statements import NEAR_DUPLICATE_GROUPS_SQL
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    apply_random_edits,
    lowercase_ascii,
    generate_text,
    run_sql,
    split_words,
)
from tests.support import assert_rows_equal, collect_sorted_tuples


def brute_force(rows, similarity):
    size = similarity.shingle
    threshold = Fraction(str(similarity.threshold))
    shingle_sets = [
        {
            tuple(words[pos : pos + size])
            for pos in range(max(len(words) - size + 1, 1))
            if words
        }
        for words in (split_words(lowercase_ascii(text)) for _, text in rows)
    ]
    neighbors = [
        {
            j
            for j, b in enumerate(shingle_sets)
            if i != j and a and len(a & b) >= threshold * len(a | b)
        }
        for i, a in enumerate(shingle_sets)
    ]
    for index, (doc_id, _) in enumerate(rows):
        visited = frontier = {index}
        while (
            frontier := set().union(*(neighbors[node] for node in frontier)) - visited
        ):
            visited = visited | frontier
        component_id = min({rows[node][0] for node in visited} - {None}, default=None)
        yield {
            "doc_id": doc_id,
            "n_shingles": len(shingle_sets[index]),
            "component_id": component_id,
            "n_links": len(neighbors[index]),
        }


def make_near_duplicate_corpus(seed):
    """Build clusters near the threshold, an edit chain, exact duplicates and a shared passage."""
    rng = random.Random(seed)
    texts = [generate_text(rng, 70)]
    for _ in range(25):
        texts.append(apply_random_edits(rng, texts[-1], 2))
    for length, copies, edit_limit in [
        (66, 70, 5),
        (18, 20, 2),
        (300, 8, 20),
        (5, 8, 2),
    ]:
        original = generate_text(rng, length)
        texts += [
            apply_random_edits(rng, original, rng.randrange(edit_limit))
            for _ in range(copies)
        ]
    passage = generate_text(rng, 40)
    texts += [f"{passage} {generate_text(rng, rng.randrange(20))}" for _ in range(40)]
    texts += [texts[0].upper(), "a b", "A\nB", "a b c", "la " * 9, "la " * 30]
    return [
        *zip(rng.sample(range(800), len(texts)), texts),
        *EDGE_CASE_ROWS,
        (None, texts[3]),
    ]


@pytest.mark.parametrize(
    ("similarity", "count_links"),
    [
        (Similarity(4, 0.85, class_limits=(3, 30)), False),
        (Similarity(3, 0.7, (2, 9)), True),
    ],
)
def test_matches_brute_force_with_small_cells_and_all_frequency_classes(
    small_blocks, monkeypatch, similarity, count_links
):
    monkeypatch.setattr(jaccard, "CELL_SHINGLES", 1500)
    rows = make_near_duplicate_corpus(similarity.shingle)
    result_df = jaccard_join(
        make_documents_df(small_blocks, rows), similarity, count_links
    )
    assert_rows_equal(result_df, brute_force(rows, similarity))


@settings(deadline=None, max_examples=300)
@given(st.integers(1, 300), st.sampled_from([0.3, 0.8, 0.85, 1]), st.integers(0, 2**32))
def test_sets_at_the_threshold_share_a_signature(n_shared, threshold, seed):
    rng = np.random.default_rng(seed)
    similarity = Similarity(threshold=threshold, class_limits=(2, 3))
    n_unshared = int(n_shared / similarity.ratio) - n_shared
    shingles = rng.integers(2**64, size=n_shared + n_unshared, dtype=np.uint64)
    frequencies = rng.integers(rng.integers(2, 5), 5, size=len(shingles))
    overlap_start = int(rng.integers(n_unshared + 1))
    left_signatures, right_signatures = (
        similarity.signatures(
            shingles[subset], frequencies[subset], len(shingles[subset])
        )
        for subset in (slice(overlap_start + n_shared), slice(overlap_start, None))
    )
    assert set(left_signatures) & set(right_signatures)


def test_large_near_duplicate_cluster_produces_no_tiles(spark, monkeypatch):
    tile_dfs, build_tiles = [], jaccard._tiles
    monkeypatch.setattr(
        jaccard,
        "_tiles",
        lambda *args: tile_dfs.append(build_tiles(*args)) or tile_dfs[0],
    )
    original = generate_text(random.Random(5), 100)
    long_text = " ".join(map(str, range(100_000)))
    rows = [(n, f"{original} copy{n % 3000}") for n in range(4000)]
    rows += [(-1, long_text), (-2, long_text + " x")]
    result_df = jaccard_join(make_documents_df(spark, rows), count_links=False)
    assert collect_sorted_tuples(result_df.groupBy("component_id").count()) == [
        (-2, 2),
        (0, 4000),
    ]
    assert tile_dfs[0].count() == 0


def test_deduplication_keeps_one_row_per_component(spark):
    rows = [
        (3, "a b"),
        (2, "A B"),
        (None, "a b"),
        (None, "c"),
        (None, "C"),
        (4, "d"),
        (4, "d"),
    ]
    docs_df = make_documents_df(spark, [*rows, (5, ""), (6, None)])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    actual = collect_sorted_tuples(
        deduplicated_df.selectExpr("doc_id", "lower(text)", "row_key")
    )
    expected = [(None, "c"), (2, "a b"), (4, "d"), (5, ""), (6, None)]
    assert actual == [(*row, "mine") for row in expected]


def test_handles_empty_input(spark):
    assert jaccard_join(make_documents_df(spark, [])).count() == 0


def test_query_matches_reference_sql(spark, corpus_dir):
    expected = run_sql(corpus_dir, NEAR_DUPLICATE_GROUPS_SQL)
    assert_rows_equal(queries.near_duplicate_groups(spark, corpus_dir), expected)


def test_query_counts_links_within_component(spark, tmp_path):
    original = generate_text(random.Random(5), 100)
    rows = [(n, f"{original} copy{n % 4}") for n in range(6)] + [(6, "a b"), (7, "")]
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = queries.near_duplicate_groups(spark, str(tmp_path))
    expected = [(n, 0, 5) for n in range(6)] + [(6, 6, 0), (7, 7, 0)]
    assert (
        collect_sorted_tuples(result_df, "doc_id", "component_id", "n_links")
        == expected
    )
