"""Helpers to read documents, apply UDFs to their text, and join decisions back to their rows."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from castnet.llm.arrays import chunk_by_size
from castnet.sources.scratch import stage

DOC_ID = "bigint(doc_id) AS doc_id"
TEXT_BYTES = "binary(coalesce(string(text), ''))"
# Join key that distinguishes rows with null or duplicate ids. Struct fields join null-safely.
ROW_KEY = f"struct({DOC_ID}, xxhash64(string(text)) AS text_hash) AS row_key"


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the `documents`, `labels` or `benchmark` table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the id's CRC-32 modulo `n_folds` equals `fold`. A null id is in no fold."""
    return expr(f"pmod(crc32(binary(string(doc_id))), {n_folds}) <=> {fold}")


def apply_text_udf(
    func: Callable[[Sequence[bytes]], Sequence], schema: str, chunk_bytes: int = 1 << 19
) -> Column:
    """Compute a struct column from `text`, processing texts in chunks of about `chunk_bytes`.

    `func` takes a list of UTF-8 texts and returns one sequence of values per field in `schema`.
    """
    result_type = StructType.fromDDL(schema)
    arrow_fields = list(to_arrow_type(result_type))

    def compute_chunk(texts: Sequence[bytes]) -> pa.StructArray:
        columns = zip(func(texts), arrow_fields, strict=True)
        arrays = [pa.array(values, field.type) for values, field in columns]
        return pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    def compute(texts: pa.Array) -> pa.Array:
        chunks = chunk_by_size(texts.to_pylist(), chunk_bytes)
        return pa.concat_arrays([compute_chunk(chunk) for chunk in chunks])

    return arrow_udf(compute, result_type)(expr(TEXT_BYTES))


def join_decisions(
    docs: DataFrame, decisions: DataFrame, key_expr: str = ROW_KEY
) -> DataFrame:
    """Inner join documents to `decisions`, which must be unique on `row_key`.

    Document columns are nested in the `row` struct to avoid name collisions. The decisions are
    staged first so that adaptive query execution can split skewed keys.
    """
    return docs.selectExpr(key_expr, "struct(*) AS row").join(
        stage(decisions), "row_key"
    )
