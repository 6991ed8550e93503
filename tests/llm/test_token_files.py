import os
import random
import zlib
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from castnet.llm import queries, token_files
from castnet.llm.token_files import read_token_files, write_token_files
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    read_parquet_rows,
)
from tests.support import assert_rows_equal, collect_rows


def get_tokenizer_path(name=queries.TOKENIZER_NAME):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_texts(tokenizer_path, texts, end_id):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [end_id]
        for text in texts
    ]


@pytest.mark.parametrize(
    ("name", "by_word", "end_id", "dtype"),
    [
        (queries.TOKENIZER_NAME, True, 1, "<u2"),
        ("byte_bpe_50k.json", False, 70_000, "<u4"),
    ],
)
def test_round_trip(cluster_like, tmp_path, monkeypatch, name, by_word, end_id, dtype):
    monkeypatch.setattr(token_files, "CACHED_WORDS", 50)
    monkeypatch.setattr(token_files, "TOKENS_PER_READ", 100)
    rng = random.Random(1)
    output_dir = str(tmp_path / "with space")
    rows = [
        (n, generate_text(rng, n)) for n in rng.sample(range(60), 60)
    ] + EDGE_CASE_ROWS
    rows += [
        (70, "It's ~ 1~ a<|endoftext|>b ́x ΟΔΟΣ \u0085y"),
        (71, generate_text(rng, 50_000)),
    ]
    docs_df = make_documents_df(cluster_like, rows)
    manifest_df = write_token_files(
        docs_df, output_dir, get_tokenizer_path(name), end_id, by_word
    )
    Path(output_dir, "000000-lost.tokens").write_bytes(b"left by a task that failed")

    tokens_df = read_token_files(cluster_like, output_dir)
    encoded_docs = encode_texts(
        get_tokenizer_path(name), [text for _, text in rows], end_id
    )
    expected = [
        {"doc_id": row[0], "ids": token_ids}
        for row, token_ids in zip(rows, encoded_docs)
    ]
    assert_rows_equal(tokens_df.select("doc_id", "ids"), expected)
    ordered_rows = collect_rows(tokens_df.orderBy("start"))
    non_null_doc_ids = sorted(doc_id for doc_id, _ in rows if doc_id is not None)
    assert [row["doc_id"] for row in ordered_rows] == [None, None, *non_null_doc_ids]

    shards, memmap_docs = collect_rows(manifest_df), []
    assert len(shards) > 2
    for shard in shards:
        tokens = np.memmap(f"{output_dir}/{shard['name']}.tokens", dtype, "r")
        offsets = np.memmap(f"{output_dir}/{shard['name']}.offsets", "<u8", "r")
        assert shard["base"] == sum(
            len(token_ids) for _, token_ids in memmap_docs
        ) and offsets[-1] == len(tokens)
        memmap_docs += [
            (shard["base"] + start, tokens[start:end].tolist())
            for start, end in zip(offsets, offsets[1:])
        ]
    assert memmap_docs == [(row["start"], row["ids"]) for row in ordered_rows]


def test_by_word_mode_rejects_whitespace_preserving_tokenizer(spark, tmp_path):
    with pytest.raises(ValueError, match="word by word"):
        tokenizer_path = get_tokenizer_path("byte_bpe_50k.json")
        write_token_files(
            make_documents_df(spark, []), str(tmp_path), tokenizer_path, 0, by_word=True
        )


def test_handles_empty_input(spark):
    assert queries.export_tokens(make_documents_df(spark, [])).count() == 0


def test_query_matches_tokenizer_output(spark, corpus_dir):
    rows = sorted(read_parquet_rows(corpus_dir), key=lambda row: row["doc_id"])
    expected, start = [], 0
    for row, token_ids in zip(
        rows, encode_texts(get_tokenizer_path(), [row["text"] for row in rows], 1)
    ):
        checksum = zlib.crc32(np.array(token_ids, "<u4"))
        expected.append(
            row | {"start": start, "n_tokens": len(token_ids), "ids_crc32": checksum}
        )
        start += len(token_ids)
    assert_rows_equal(queries.token_export(spark, corpus_dir), expected)
