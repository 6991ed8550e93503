"""Queries that run each operator with its production settings on the tables in a data directory.

The directory holds `documents (doc_id, text, lang, source)`, `labels (doc_id, quality, toxic)` and
`benchmark (item_id, text)` as Parquet. Large results are summarised as counts and digests.
"""

import os

from pyspark.sql import DataFrame, SparkSession

from castnet.llm.context_mixing import score_documents, train_context_mixer
from castnet.llm.decontamination import find_contamination
from castnet.llm.documents import in_fold, read_corpus_table
from castnet.llm.jaccard import jaccard_join
from castnet.llm.language import identify_languages, train_language_model
from castnet.llm.mixing import plan_mixture
from castnet.llm.prefixes import Similarity
from castnet.llm.quality import classify_quality
from castnet.llm.substrings import remove_repeated_passages
from castnet.llm.token_files import read_token_files, write_token_files
from castnet.llm.toxicity import score_toxicity, train_toxicity_model
from castnet.llm.unigrams import unigram_scores
from castnet.sources.scratch import release_shuffles, new_scratch_path, stage

MIXTURE = {"weights": (3, 1, 2), "budget": 1.5, "max_copies": 2}
TOKENIZER_NAME = "word_bpe_49k.json"
END_ID = 1


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in the training mix, and its source's target."""
    plan = plan_mixture(read_corpus_table(spark, data_dir), **MIXTURE)
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "rate",
        "copies",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's context-mixing and unigram log10 probabilities, with a 10% holdout."""
    docs = read_corpus_table(spark, data_dir)
    held_out = in_fold(0, 10)
    model = train_context_mixer(docs.filter(~held_out))
    scores = stage(score_documents(docs, model).dropDuplicates(["row_key"]))
    base_scores = unigram_scores(docs, ~held_out)
    release_shuffles(docs)
    joined_scores = base_scores.join(scores, "row_key")
    return joined_scores.withColumn("held_out", held_out).select(
        *"doc_id held_out n_tokens n_known train_tokens base_score score bits_per_byte".split()
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, holding out 20% of the labels."""
    docs = read_corpus_table(spark, data_dir)
    held_out = in_fold(0, 5)
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    scores = score_toxicity(docs, train_toxicity_model(docs, labels))
    return scores.withColumn("held_out", held_out).selectExpr(
        "doc_id", "held_out", "score", "int(score >= 0.5) AS predicted"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on the `lang` column with a 25% holdout."""
    docs = read_corpus_table(spark, data_dir)
    held_out = in_fold(2, 4)
    languages = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return languages.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def quality_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return importance weights and selection flags, targeting documents labelled high quality."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return classify_quality(read_corpus_table(spark, data_dir), labels).drop("row_key")


def token_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents as token files; see `export_tokens`."""
    return export_tokens(read_corpus_table(spark, data_dir), output_dir)


def export_tokens(
    docs: DataFrame, output_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files, read them back and return each document's offset, length and checksum.

    `output_dir` defaults to a directory under `spark.checkpoint.dir`, and `tokenizer_dir` to the
    `TOKENIZER_DIR` environment variable.
    """
    spark = docs.sparkSession
    output_path = output_dir or new_scratch_path(spark, "tokens")
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    write_token_files(docs, output_path, tokenizer_path, END_ID, by_word=True)
    exported = read_token_files(spark, output_path, packed=True)
    return exported.selectExpr("doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's group and near-duplicate count (4-word shingles, Jaccard >= 0.85)."""
    similarity = Similarity(shingle=4, threshold=0.85)
    return jaccard_join(read_corpus_table(spark, data_dir), similarity)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word sequences seen in earlier documents and summarise the remaining text."""
    cleaned = remove_repeated_passages(read_corpus_table(spark, data_dir), window=13)
    return cleaned.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(kept_text, 256) AS kept_sha256"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in benchmark 10-gram matches and summarise the matched items."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(read_corpus_table(spark, data_dir), benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )
