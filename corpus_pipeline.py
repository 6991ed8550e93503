"""Five-stage pipeline that converts raw documents into token files for training.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` contains the `labels` and `benchmark`
tables. All but the last return unmodified rows of `docs`, preserving every column. Null text is
treated as empty, and an empty table passes through. See each operator's docstring for details.
"""

from pyspark.sql import DataFrame, SparkSession

from castnet.llm.decontamination import drop_contaminated
from castnet.llm.documents import read_corpus_table
from castnet.llm.jaccard import drop_near_duplicates
from castnet.llm.mixing import mix_sources
from castnet.llm.prefixes import Similarity
from castnet.llm.quality import drop_low_quality
from castnet.llm.queries import MIXTURE, export_tokens
from castnet.sources.scratch import stage


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Use importance resampling to select documents similar to those labelled high quality."""
    return drop_low_quality(docs, read_corpus_table(spark, sf_dir, "labels"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping a single row with the smallest id per group."""
    return drop_near_duplicates(docs, Similarity(shingle=5, threshold=0.8))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word 10-gram from a benchmark item, or all of a shorter item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share. Repeated documents keep their id."""
    return mix_sources(docs, **MIXTURE)


def tokenize(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all rows, including duplicates, to token files and return each row's location."""
    return export_tokens(docs, output_dir)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("token_files", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents`, materializing intermediate results as Parquet.

    Token files are written to `output_dir`, which defaults to a folder under `spark.checkpoint.dir`.
    """
    *filter_stages, (_, export_fn) = STAGES
    docs = read_corpus_table(spark, sf_dir)
    for _, stage_fn in filter_stages:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return export_fn(spark, docs, sf_dir, output_dir)
