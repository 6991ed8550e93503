import random
from collections import Counter
from itertools import accumulate

import corpus_pipeline
from castnet.sources.scratch import stage
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    apply_random_edits,
    generate_text,
    read_parquet_rows,
)
from tests.support import collect_sorted_tuples


def test_each_stage_outputs_expected_documents(spark, tmp_path):
    rng = random.Random(1)
    clean_rows = [(n, generate_text(rng, 150), "abc"[n % 3]) for n in range(90)]
    # Synthetic low-quality documents, duplicates and a leaked benchmark item.
    low_quality_rows = [
        (n, generate_text(rng, 150).replace(" ", "### "), "a") for n in range(100, 120)
    ]
    duplicate_rows = [
        (200, clean_rows[0][1], "b"),
        (201, apply_random_edits(rng, clean_rows[1][1], 1), "c"),
        clean_rows[2],
    ]
    benchmark_text = generate_text(rng, 15)
    contaminated_row = (
        300,
        f"{generate_text(rng, 80)} {benchmark_text} {generate_text(rng, 80)}",
        "a",
    )
    docs_df = make_documents_df(
        spark,
        [
            *clean_rows,
            *low_quality_rows,
            *duplicate_rows,
            contaminated_row,
            *EDGE_CASE_ROWS,
        ],
        "source",
    )
    labels = [(n, int(n < 100)) for n, *_ in clean_rows + low_quality_rows if n % 2]
    spark.createDataFrame(labels, ["doc_id", "quality"]).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    benchmark_df = spark.createDataFrame([(1, benchmark_text)], ["item_id", "text"])
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")

    id_counts_by_stage = [
        Counter(doc_id for doc_id, in collect_sorted_tuples(docs_df, "doc_id"))
    ]
    for name, transform in corpus_pipeline.STAGES:
        input_columns, docs_df = docs_df.columns, stage(
            transform(spark, docs_df, str(tmp_path))
        )
        assert name == "token_files" or docs_df.columns == input_columns
        id_counts_by_stage.append(
            Counter(doc_id for doc_id, in collect_sorted_tuples(docs_df, "doc_id"))
        )
    raw, filtered, deduplicated, decontaminated, mixed, written = id_counts_by_stage
    assert set(raw - filtered) == set(range(100, 120))
    assert set(filtered - deduplicated) == {2, 200, 201, 904}
    assert set(deduplicated - decontaminated) == {300}
    assert [sum(mixed[n] for n in range(source, 90, 3)) for source in range(3)] == [
        60,
        25,
        50,
    ]
    assert written == mixed


def test_handles_empty_input(spark, data_set):
    data_dir = data_set("sf0.001")
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet").limit(0)
    for _, transform in corpus_pipeline.STAGES:
        docs_df = stage(transform(spark, docs_df, data_dir))
    assert docs_df.count() == 0


def test_pipeline_end_to_end(spark, data_set):
    data_dir = data_set("sf0.001")
    result_df = corpus_pipeline.run(spark, data_dir)
    offsets, token_counts, doc_ids = zip(
        *collect_sorted_tuples(result_df, "start", "n_tokens", "doc_id")
    )
    assert list(offsets) == list(accumulate(token_counts[:-1], initial=0)) and list(
        doc_ids
    ) == sorted(doc_ids)
    texts = [
        row["text"] for row in read_parquet_rows(data_dir) if row["doc_id"] in doc_ids
    ]
    assert len(texts) == len(set(texts)) > 100
    assert all(
        row["quality"]
        for row in read_parquet_rows(data_dir, "labels")
        if row["doc_id"] in doc_ids
    )
