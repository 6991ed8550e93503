"""Reductions to one row per key. These use aggregates, so tasks combine rows before the shuffle."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from castnet.functions.literals import alias_columns, quote_identifiers

RECORD_ORDER = ("scraped_at", "record_id")
CAPTURE_ORDER = ("fetched_at", "page_id")


def summarize(df: DataFrame, keys: Sequence[str], /, **aggregations: str) -> DataFrame:
    """Group by `keys` and compute the named SQL aggregates."""
    return df.groupBy(*keys).agg(*map(expr, alias_columns(aggregations)))


def latest(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the latest row per key by `order`. All columns are shuffled, so prune them first."""
    value_columns = quote_identifiers(name for name in df.columns if name not in keys)
    latest_row_expr = (
        f"max_by(struct({value_columns}), struct({quote_identifiers(order)}))"
    )
    return summarize(df, keys, _row=latest_row_expr).select(*keys, "_row.*")


def pick_valid_values(
    candidates: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    first: Mapping[str, str] | None = None,
    last: Mapping[str, str] | None = None,
    flags: Sequence[str] = (),
) -> DataFrame:
    """Merge each key's candidate rows, selecting each column's value independently.

    `first` and `last` map a column to its validity condition, and select the first or last valid
    value by `order`. Each column in `flags` is true if it is true in any candidate row.
    """
    sort_key = f"struct({quote_identifiers(order)})"
    value_aggs = {
        name: f"{agg_func}({name}, if({condition}, {sort_key}, NULL))"
        for agg_func, fields in (("min_by", first), ("max_by", last))
        for name, condition in (fields or {}).items()
    }
    flag_aggs = {flag: f"coalesce(bool_or({flag}), false)" for flag in flags}
    return summarize(candidates, keys, **value_aggs, **flag_aggs)


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, using a balanced tree to keep query planning fast."""
    if len(dfs) == 1:
        return dfs[0]
    middle = len(dfs) // 2
    return union_all(dfs[:middle]).unionByName(
        union_all(dfs[middle:]), allowMissingColumns=True
    )
