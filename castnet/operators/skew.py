"""Salted joins that keep tasks balanced when the join keys are skewed.

Adaptive Query Execution only optimizes a skewed join if both sides come directly from a shuffle.
That does not hold when one side is aggregated on the join key, as in most joins here.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr

from castnet.functions.literals import identifier
from castnet.operators.reduce import summarize

ROWS_PER_SALT_SETTING = "spark.castnet.rowsPerLane"
DEFAULT_ROWS_PER_SALT = 20_000

# Any key outside the top MAX_HOT_KEYS by frequency accounts for less than 0.1% of the rows.
MAX_HOT_KEYS = 1024
MAX_SALTS = 4096

# Caps the broadcast size in `prefilter_by_keys`, regardless of the number of lookup keys.
PREFILTER_BUCKETS = 1 << 22


@dataclass(frozen=True)
class Salting:
    """Salt counts for a table's hot keys, proportional to row count. Other keys use one salt."""

    key_types: Sequence[str]
    lanes_by_hash: dict[int, int]

    @classmethod
    def measure(cls, df: DataFrame, keys: Sequence[str], fan_out: int = 1) -> "Salting":
        """Compute salt counts for the hot keys in `df`, expecting `fan_out` matches per row.

        Triggers a Spark job over `df` and collects at most `MAX_HOT_KEYS` integer pairs.
        """
        setting = df.sparkSession.conf.get(
            ROWS_PER_SALT_SETTING, str(DEFAULT_ROWS_PER_SALT)
        )
        rows_per_salt = max(1, int(setting) // fan_out)
        key_types = [df.schema[key].dataType.simpleString() for key in keys]
        hashes = df.selectExpr(f"{_key_hash_expr(keys, key_types)} AS key_hash")
        salt_counts = summarize(
            hashes, ["key_hash"], lanes=f"ceil(count(*) / {rows_per_salt})"
        )
        hot_keys = (
            salt_counts.filter("lanes > 1").orderBy(desc("lanes")).take(MAX_HOT_KEYS)
        )
        return cls(
            key_types, {key_hash: min(count, MAX_SALTS) for key_hash, count in hot_keys}
        )

    def keys(self, keys: Sequence[str]) -> list[str]:
        """Return the join keys to use after `split` and `replicate`."""
        return [*keys, "_lane"] if self.lanes_by_hash else list(keys)

    def split(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Salt each row by hashing its contents, so task retries are deterministic."""
        if not self.lanes_by_hash:
            return df
        return df.selectExpr(
            "*", f"int(pmod(xxhash64(*), {self._lanes(keys)})) AS _lane"
        )

    def replicate(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Replicate each row once per salt value of its key."""
        if not self.lanes_by_hash:
            return df
        return df.selectExpr(
            "*", f"explode(sequence(0, {self._lanes(keys)} - 1)) AS _lane"
        )

    def join(
        self,
        left: DataFrame,
        right: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
        also_on: Sequence[str] = (),
    ) -> DataFrame:
        """Join on the salted `keys` and any `also_on` columns; `left` is the skewed side."""
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(
                f"A salted join cannot be {how!r}: it copies rows of its right side"
            )
        join_keys = [*self.keys(keys), *also_on]
        joined = self.split(left, keys).join(
            self.replicate(right, keys), join_keys, how
        )
        return joined.drop("_lane") if self.lanes_by_hash else joined

    def _lanes(self, keys: Sequence[str]) -> str:
        key_hash = _key_hash_expr(keys, self.key_types)
        hashes = ", ".join(f"{value}L" for value in self.lanes_by_hash)
        salt_counts = ", ".join(map(str, self.lanes_by_hash.values()))
        lookup = f"map_from_arrays(array({hashes}), array({salt_counts}))[{key_hash}]"
        return f"if({key_hash} IN ({hashes}), {lookup}, 1)"


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    fan_out: int = 1,
) -> DataFrame:
    """Compute `left.join(right, keys, how)`, salting hot keys in `left` to balance tasks.

    `left` is evaluated twice, so checkpoint it first if it is expensive to compute.
    """
    return Salting.measure(left, keys, fan_out).join(left, right, keys, how)


def prefilter_by_keys(
    df: DataFrame, key: str, lookup_df: DataFrame, lookup_key: str
) -> DataFrame:
    """Drop most rows whose string `key` is not in `lookup_df`, without shuffling `df`.

    Matching by hash bucket allows false positives but no false negatives, so an exact join must
    follow. This avoids expensive work on wide rows, such as parsing unrequested pages.
    """
    buckets = lookup_df.selectExpr(
        f"pmod(xxhash64({lookup_key}), {PREFILTER_BUCKETS}) AS _bucket"
    )
    join_condition = expr(f"pmod(xxhash64({key}), {PREFILTER_BUCKETS}) = _bucket")
    return df.join(broadcast(buckets.distinct()), join_condition, "left_semi")


def _key_hash_expr(keys: Sequence[str], key_types: Sequence[str]) -> str:
    key_exprs = (
        f"try_cast({identifier(key)} AS {dtype})" for key, dtype in zip(keys, key_types)
    )
    return f"xxhash64({', '.join(key_exprs)})"
