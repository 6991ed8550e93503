"""Skew-tolerant running aggregates, ranks and slices over ordered groups.

A window partitioned by a key sends all of that key's rows to one task. These operators avoid that
bottleneck.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, expr, row_number

from castnet.functions.literals import quote_identifiers
from castnet.operators.reduce import summarize, union_all
from castnet.operators.skew import salted_join
from castnet.sources.scratch import checkpoint

SortOrder = Sequence[Column | str]

# Bin size for range joins between spans and numbered rows.
BLOCK_ROWS = 32
# Long integer sequences are generated in chunks of this size.
RANGE_CHUNK_SIZE = 4096

_COMBINE_EXPRS = {
    "sum": "coalesce(_carried + _within, _carried, _within)",
    "max": "greatest(_carried, _within)",
    "min": "least(_carried, _within)",
}


@dataclass(frozen=True)
class OrderedGroups:
    """Rows range-partitioned by `(keys, order)` into evenly sized partitions.

    A large group spans several partitions. Windows are evaluated within each partition, then
    combined with the group's aggregate over the preceding partitions.
    """

    ranged: DataFrame
    keys: Sequence[str]
    order: SortOrder
    range_count: int

    @classmethod
    def of(
        cls, frame: DataFrame, keys: Sequence[str], order: SortOrder
    ) -> "OrderedGroups":
        partitioned = frame.repartitionByRange(*keys, *order)
        # Range bounds are sampled, so checkpoint to keep them stable across consumers and retries.
        partitioned = checkpoint(
            partitioned.selectExpr("*", "spark_partition_id() AS _range")
        )
        return cls(partitioned, keys, order, partitioned.rdd.getNumPartitions())

    def running(
        self, name: str, agg_func: str, value: str, inclusive: bool = True
    ) -> "OrderedGroups":
        """Add the running `sum`, `max` or `min` of `value` within each group as column `name`."""
        partition_keys = [*self.keys, "_range"]
        local_agg = expr(f"{agg_func}({value})").over(
            _build_preceding_window(partition_keys, self.order, inclusive)
        )
        if self.range_count <= 1:
            return replace(self, ranged=self.ranged.withColumn(name, local_agg))
        # Only one group can cross each boundary, so this broadcasts at most one row per partition.
        prefix_aggs = broadcast(self._carried(agg_func, value))
        combined = (
            self.ranged.withColumn("_within", local_agg)
            .join(
                prefix_aggs,
                expr(f"struct({quote_identifiers(partition_keys)}) = _part"),
                "left",
            )
            .withColumn(name, expr(_COMBINE_EXPRS[agg_func]))
            .drop("_part", "_carried", "_within")
        )
        return replace(self, ranged=combined)

    def rows(self) -> DataFrame:
        return self.ranged.drop("_range")

    def _carried(self, agg_func: str, value: str) -> DataFrame:
        """Aggregate a group's preceding partitions for each of its partitions after the first."""
        partition_keys = [*self.keys, "_range"]
        preceding_window = _build_preceding_window(
            self.keys, ["_range"], inclusive=False
        )
        partition_totals = summarize(
            self.ranged, partition_keys, _total=f"{agg_func}({value})"
        )
        return partition_totals.select(
            expr(f"struct({quote_identifiers(partition_keys)}) AS _part"),
            expr(f"{agg_func}(_total)").over(preceding_window).alias("_carried"),
        ).filter("_carried IS NOT NULL")


def number_rows(frame: DataFrame, keys: Sequence[str], order: SortOrder) -> DataFrame:
    """Add `number`, the one-based row number within each group."""
    return OrderedGroups.of(frame, keys, order).running("number", "sum", "1").rows()


def top_k(frame: DataFrame, keys: Sequence[str], order: SortOrder, k: int) -> DataFrame:
    """Return the first `k` rows of each group, with a one-based row number in `seq`.

    Up to Spark's window group limit threshold, each task keeps only `k` rows per group before the
    shuffle. Spark skips that optimisation for larger `k`, so rows are numbered across range
    partitions instead.
    """
    if k > _get_window_group_limit(frame):
        top_rows = number_rows(frame, keys, order).filter(f"number <= {k}")
        return top_rows.selectExpr("* EXCEPT (number)", "int(number) AS seq")
    if not keys:
        frame = frame.orderBy(*order).limit(k)
    ranked = frame.withColumn(
        "seq", row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(f"seq <= {k}")


def top_k_by_depth(
    frame: DataFrame, keys: Sequence[str], order: SortOrder, depth: str
) -> DataFrame:
    """Apply `top_k` with a per-group `k` from the `depth` column. Materialize `frame` first.

    Groups whose `k` exceeds the window group limit threshold are ranked separately, so the other
    groups can still be limited before the shuffle.
    """
    within_limit = f"{depth} <= {_get_window_group_limit(frame)}"
    conditions = within_limit, f"NOT {within_limit}"
    max_depths = frame.selectExpr(
        *(f"max(if({condition}, {depth}, NULL))" for condition in conditions)
    ).first()
    results = [
        top_k(frame.filter(condition), keys, order, k)
        for condition, k in zip(conditions, max_depths)
        if k
    ]
    return union_all(results or [top_k(frame, keys, order, 1)]).filter(
        f"seq <= {depth}"
    )


def explode_range(
    frame: DataFrame, first: str, last: str, name: str, rebalance: bool = False
) -> DataFrame:
    """Repeat each row for every integer from `first` through `last`; empty ranges yield no rows.

    With `rebalance`, the chunks of a long range are repartitioned across tasks.
    """
    chunk_starts = f"sequence(bigint({first}), bigint({last}), {RANGE_CHUNK_SIZE}L)"
    chunks = frame.selectExpr(
        "*", f"explode(if({first} <= {last}, {chunk_starts}, NULL)) AS _start"
    )
    if rebalance:
        chunks = chunks.repartition(*chunks.columns)
    chunk_values = f"sequence(_start, least(_start + {RANGE_CHUNK_SIZE - 1}, {last}))"
    return chunks.selectExpr("* EXCEPT (_start)", f"explode({chunk_values}) AS {name}")


def range_join_spans(
    spans: DataFrame, numbered_rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join each span to the rows of its group with `number` from `first_number` to `last_number`.

    Row numbers are binned and the bin is added to the join key, so cost scales with the output
    size rather than the product of a hot key's spans and rows.
    """
    binned_spans = explode_range(
        spans,
        f"first_number div {BLOCK_ROWS}",
        f"last_number div {BLOCK_ROWS}",
        "_block",
    )
    binned_rows = numbered_rows.selectExpr("*", f"number div {BLOCK_ROWS} AS _block")
    joined = salted_join(binned_spans, binned_rows, [*keys, "_block"])
    return joined.filter("number BETWEEN first_number AND last_number").drop("_block")


def _get_window_group_limit(frame: DataFrame) -> int:
    return int(
        frame.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )


def _build_preceding_window(keys: Sequence[str], order: SortOrder, inclusive: bool):
    window = Window.partitionBy(*keys).orderBy(*order)
    return window.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
