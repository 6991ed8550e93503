"""A word unigram model with additive smoothing, used as a baseline for stronger models."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castnet.llm.arrays import distinct, look_up
from castnet.llm.blocks import (
    Blocks,
    assign_buckets,
    pack_messages,
    expand_repeats,
    unpack_messages,
)
from castnet.llm.documents import ROW_KEY, TEXT_BYTES
from castnet.llm.words import TokenizedTexts

_END_TOKEN = 0
_ROW_KEY_TYPE = pa.struct({"doc_id": pa.int64(), "text_hash": pa.int64()})


def unigram_scores(
    docs: DataFrame, is_training: Column, smoothing: float = 0.1
) -> DataFrame:
    """Return `(row_key, n_tokens, n_known, train_tokens, base_score)` for every row.

    Tokens are the words, with A-Z lowercased, plus one end token. They are counted by 64-bit hash
    over all rows where `is_training` is true. `base_score` is the text's log10 probability, with
    one smoothing pseudocount reserved for unknown tokens. The vocabulary size is unbounded: it
    stays partitioned, and each block of documents receives only the counts it needs.
    """
    training_flag = is_training.eqNullSafe(True).alias("training")
    blocks = Blocks.deal(
        docs.select(F.expr(ROW_KEY), F.expr(f"{TEXT_BYTES} AS text"), training_flag)
    )
    partial_counts = blocks.map(
        partial(_count_tokens_by_bucket, blocks.buckets),
        "bucket int, block int, keys array<bigint>, counts array<int>",
    )
    scored = blocks.map(
        partial(_score_documents, smoothing),
        "row_key struct<doc_id: bigint, text_hash: bigint>, n_tokens bigint, n_known bigint, "
        "log_counts double, repeats bigint",
        blocks.add_up(partial_counts, at_least=1),
    )
    bucket_totals = blocks.by_bucket(
        _count_tokens_and_types, "tokens bigint, types bigint", partial_counts
    )
    corpus_totals = bucket_totals.selectExpr(
        "struct(sum(tokens) AS tokens, sum(types) AS types)"
    ).scalar()
    denominator = f"corpus.tokens + {float(smoothing)!r}D * (corpus.types + 1)"
    return (
        expand_repeats(scored)
        .withColumn("corpus", corpus_totals)
        .selectExpr(
            "row_key",
            "n_tokens",
            "n_known",
            "corpus.tokens AS train_tokens",
            f"log_counts - n_tokens * log10({denominator}) AS base_score",
        )
    )


def _hash_tokens(docs: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and source row index of every token in the documents."""
    words = TokenizedTexts([text.lower() for text in docs["text"].to_pylist()])
    end_tokens = np.full(len(docs), _END_TOKEN, np.uint64)
    return np.append(words.hashes, end_tokens), np.append(
        words.owners(), np.arange(len(docs))
    )


def _count_tokens_by_bucket(buckets: int, docs: pa.Table) -> pa.Table:
    tokens, row_indices = _hash_tokens(docs)
    keys = distinct(tokens)
    train_tokens = np.sort(tokens[docs["training"].to_numpy()[row_indices]])
    counts = np.diff(
        np.searchsorted(train_tokens, keys), append=len(train_tokens)
    ).astype(np.int32)
    headers = {
        "bucket": assign_buckets(keys, buckets),
        "block": docs["block"][0].as_py(),
    }
    return pack_messages(headers, keys=keys, counts=counts)


def _count_tokens_and_types(parcels: pa.Table) -> pa.Table:
    keys, counts = unpack_messages(parcels, "keys", "counts")
    return pa.table(
        {"tokens": [int(counts.sum())], "types": [len(distinct(keys[counts > 0]))]}
    )


def _score_documents(smoothing: float, docs: pa.Table, answers: pa.Table) -> pa.Table:
    tokens, row_indices = _hash_tokens(docs)
    counts = look_up(*unpack_messages(answers, "keys", "totals"), tokens.view(np.int64))
    return pa.table(
        {
            "row_key": docs["row_key"].cast(_ROW_KEY_TYPE),
            "n_tokens": np.bincount(row_indices),
            "n_known": np.bincount(row_indices[counts > 0], minlength=len(docs)),
            "log_counts": np.bincount(row_indices, np.log10(counts + smoothing)),
            "repeats": docs["repeats"],
        }
    )
