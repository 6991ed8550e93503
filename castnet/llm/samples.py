"""Bounded, reproducible samples of labelled documents, for fitting classifiers."""

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc

from castnet.llm.documents import DOC_ID, TEXT_BYTES
from castnet.operators.reduce import summarize
from castnet.sources.scratch import stage


def uniform(seed: int, key: str) -> str:
    """Return a SQL expression for a uniform value in (0, 1), determined by `seed` and `key`."""
    return f"((shiftrightunsigned(xxhash64({seed}, {key}), 12) + 0.5D) / {2**52}D)"


def sample_labelled(
    docs: DataFrame, labels: DataFrame, max_docs: int, seed: int = 0
) -> DataFrame:
    """Sample up to `max_docs` ids from `labels (doc_id, label)` as `(doc_id, text, label, lot)`.

    Classes are roughly balanced where their sizes allow, both overall and in any prefix ordered by
    the random sort key `lot`. Null ids and labels are ignored. Only the sampled ids are broadcast;
    no text is shuffled.
    """
    labels = labels.selectExpr(DOC_ID, "label").dropna()
    class_counts = summarize(labels, ["label"], members="count(*)")
    class_counts = class_counts.orderBy(desc("members"), "label").limit(max_docs)
    sampled_ids = (
        labels.join(broadcast(class_counts), "label")
        .selectExpr("doc_id", "label", f"{uniform(seed, 'doc_id')} * members AS lot")
        .orderBy("lot", "doc_id", "label")
        .limit(max_docs)
    )
    return docs.selectExpr(DOC_ID, "text").join(
        broadcast(sampled_ids.distinct()), "doc_id"
    )


def collect_examples(
    sample: DataFrame, max_docs: int, max_bytes: int
) -> tuple[list[bytes], list]:
    """Collect the texts and labels of the first distinct rows, up to `max_docs` and `max_bytes`.

    Texts larger than 1/16 of `max_bytes` are skipped so that no single text dominates the budget.
    """
    rows = sample.selectExpr(f"{TEXT_BYTES} AS text", "label", "lot")
    rows = rows.filter(f"length(text) <= {max_bytes // 16}")
    rows = stage(summarize(rows, ["text", "label"], lot="min(lot)"))
    ordered = rows.orderBy("lot", "text", "label")
    sizes = ordered.selectExpr("length(text)").limit(max_docs).toArrow()[0].to_pylist()
    examples = ordered.limit(
        sum(total <= max_bytes for total in accumulate(sizes))
    ).toArrow()
    return examples["text"].to_pylist(), examples["label"].to_pylist()
