"""Helpers for building small synthetic corpora that cover the operators' edge cases."""

import random
import re
import zlib
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

SYLLABLES = ("ka", "lo", "mi", "ren", "tu", "sa")
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row row_key block size score copies label rank digest stratum m shares".split()
)

EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\x0b\x0c"),
    (903, "one"),
    (None, "a row without an id"),
    (None, None),
    (904, "the same row twice"),
    (904, "the same row twice"),
    (905, "one id"),
    (905, "for two texts"),
    (-(2**63), "ÄÖ ß no break 漢字 😀 é \x00 \x1c"),
    (2**63 - 1, "x" * 20_000),
]


def make_documents_df(spark, rows, *extra_columns: str):
    """Build a DataFrame from `(doc_id, text, *extra_columns)` rows and add `CONFLICTING_COLUMNS`."""
    string_fields = dict.fromkeys(("text", *extra_columns), pa.string())
    schema = pa.schema({"doc_id": pa.int64(), **string_fields})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    docs = spark.createDataFrame(table).coalesce(3)
    return docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("mine")))


def generate_text(rng: random.Random, num_words: int, syllables=SYLLABLES) -> str:
    """Generate text with `num_words` random synthetic words."""
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return " ".join(words)


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with random word substitutions, insertions and deletions."""
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = [f"w{rng.randrange(999)}"] * rng.randint(
            0, 1
        )
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def assign_fold(doc_id: int | None, num_folds: int) -> int | None:
    return None if doc_id is None else zlib.crc32(str(doc_id).encode()) % num_folds


def read_parquet_rows(data_dir: str, name: str = "documents") -> list[dict]:
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def run_sql(data_dir: str, statement: str) -> list[dict]:
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.execute(f"CREATE VIEW {name} AS FROM '{Path(data_dir, name)}.parquet'")
        result = conn.sql(statement)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]
