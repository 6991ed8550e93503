import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from castnet.llm import fingerprints
from castnet.llm.arrays import GOLDEN_GAMMA, mix64, rolling_hashes
from castnet.llm.fingerprints import OrderMinHash, fingerprint_documents
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    apply_random_edits,
    generate_text,
)
from tests.support import assert_rows_equal, collect_sorted_tuples


def reference_fingerprint(text, hasher):
    """Compute Order MinHash by fully sorting the occurrence-indexed k-mers per hash function."""
    padding = [0x110000] * (hasher.kmer - 1)
    code_points = np.array([*padding, *map(ord, text or ""), *padding], np.uint64)
    kmers = rolling_hashes(mix64(code_points), hasher.kmer)
    counts = Counter()
    occurrence_indices = []
    for kmer in kmers.tolist():
        occurrence_indices.append(counts[kmer])
        counts[kmer] += 1
    elements = mix64(
        kmers + np.array(occurrence_indices, np.uint64) * GOLDEN_GAMMA
    ).tolist()
    entries = []
    for salt in mix64(
        np.arange(1, hasher.entries + 1, dtype=np.uint64) * GOLDEN_GAMMA
    ).tolist():
        ranked = sorted(
            range(len(kmers)), key=lambda pos: elements[pos] * (salt | 1) % 2**32
        )
        entry = np.zeros(1, np.uint64)
        for pos in sorted(ranked[: hasher.picks]):
            entry = mix64(entry * GOLDEN_GAMMA + kmers[pos])
        entries.append(entry.astype("<u4").tobytes())
    return b"".join(entries)


def make_number_text(start, count):
    return " ".join(map(str, range(start, start + count)))


def likeness(spark, pairs, hasher=OrderMinHash(entries=256)):
    pairs_df = make_documents_df(
        spark, [(n, *pair) for n, pair in enumerate(pairs)], "other"
    )
    pairs_df = pairs_df.withColumn("both", hasher.fingerprints("text", "other"))
    similarity_df = pairs_df.select(
        "doc_id", hasher.likeness(col("both")[0], col("both")[1])
    )
    return [value for _, value in collect_sorted_tuples(similarity_df)]


def test_fingerprints_match_reference(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "KMERS_PER_STEP", 50)
    hasher = OrderMinHash(kmer=4, picks=3, entries=8)
    rng = random.Random(1)
    rows = [(n, generate_text(rng, n)) for n in range(40)] + EDGE_CASE_ROWS
    expected = [
        {"doc_id": n, "fingerprint": reference_fingerprint(text, hasher)}
        for n, text in rows
    ]
    assert_rows_equal(
        fingerprint_documents(make_documents_df(spark, rows), hasher), expected
    )


def test_similarity_decreases_with_more_edits(spark):
    rng = random.Random(2)
    text = " ".join(str(rng.random())[2:8] for _ in range(400))
    scores = likeness(
        spark,
        [(text, apply_random_edits(rng, text, n)) for n in (0, 20, 100, 400, 5000)],
    )
    assert (
        scores == sorted(set(scores), reverse=True)
        and scores[0] == 1
        and scores[-1] < 0.02
    )


def test_similarity_depends_on_kmer_order_and_repetition(spark):
    first = make_number_text(1000, 1000)
    second = make_number_text(5000, 1000)
    swapped_score, repeated_score = likeness(
        spark, [(first + second, second + first), (first, first * 2)]
    )
    assert swapped_score == pytest.approx(0.5, abs=0.12)
    assert repeated_score == pytest.approx(0.25, abs=0.1)


def test_long_text_is_not_truncated(spark):
    prefix, suffix, other_suffix = (
        make_number_text(n, 70_000) for n in (10**5, 10**6, 10**7)
    )
    [similarity] = likeness(
        spark, [(prefix + suffix, prefix + other_suffix)], OrderMinHash()
    )
    assert 0 < similarity < 0.3


def test_handles_empty_input(spark):
    assert fingerprint_documents(make_documents_df(spark, [])).count() == 0
