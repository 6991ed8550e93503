"""Pairwise co-occurrence counts for the values of an array column."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from castnet.operators.reduce import summarize

TILE_SIZE = 64


def count_cooccurrences(
    df: DataFrame,
    array_col: str,
    keys: Sequence[str] = (),
    with_self: bool = False,
    row_weight: str = "1",
) -> DataFrame:
    """Count the rows containing each pair of values, as `(keys, src, dst, weight)`, `src < dst`.

    `array_col` must hold sorted arrays without duplicates. `with_self` adds `src = dst` pairs,
    weighted by the number of rows containing the value. Each row counts `row_weight` times.

    Pairs are generated within each row, without a self-join, so frequent values cause no skew.
    Long arrays are split into tiles. The first shuffle distributes the tiles across tasks and
    merges duplicates, so each distinct tile is exploded only once.
    """
    size_expr = f"size({array_col})"
    tiles = (
        df.selectExpr(
            *keys,
            array_col,
            f"{row_weight} AS copies",
            f"explode(if({size_expr} > {0 if with_self else 1}, "
            f"sequence(1, {size_expr}, {TILE_SIZE}), NULL)) AS low",
        )
        .selectExpr("*", f"explode(sequence(low, {size_expr}, {TILE_SIZE})) AS high")
        .selectExpr(
            *keys,
            "copies",
            f"slice({array_col}, low, {TILE_SIZE}) AS sources",
            f"if(high = low, NULL, slice({array_col}, high, {TILE_SIZE})) AS targets",
        )
    )
    if df.isStreaming:
        # Only repartition: a streaming aggregation would keep every tile in state.
        tiles = tiles.repartition(
            int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        )
    else:
        tiles = summarize(tiles, [*keys, "sources", "targets"], copies="sum(copies)")
    pairs = (
        tiles.selectExpr("*", "explode(sources) AS src")
        .selectExpr(
            *keys, "src", "explode(coalesce(targets, sources)) AS dst", "copies"
        )
        .filter("src <= dst" if with_self else "src < dst")
    )
    return summarize(pairs, [*keys, "src", "dst"], weight="sum(copies)")
