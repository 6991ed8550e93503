"""Network growth metrics over time."""

from pyspark.sql import DataFrame

from castnet.operators.pairs import count_cooccurrences
from castnet.operators.reduce import summarize, union_all
from castnet.sources.scratch import checkpoint


def network_growth(casts: DataFrame) -> DataFrame:
    """Count active, new and cumulative performers and edges per upload month.

    `casts` is the output of `get_dated_casts`. The per-edge month lists and the unpartitioned
    windows for the running totals are both bounded by the number of calendar months.
    """
    videos = checkpoint(
        casts.selectExpr("trunc(upload_day, 'month') AS upload_month", "members")
    )
    monthly_edges = count_cooccurrences(
        videos, "members", ["upload_month"], with_self=True
    )
    edge_history = summarize(
        monthly_edges, ["src", "dst"], months="sort_array(collect_list(upload_month))"
    )
    activity = edge_history.selectExpr(
        "src != dst AS is_tie", "posexplode(months) AS (earlier, upload_month)"
    )
    monthly_counts = summarize(
        union_all([activity, videos.select("upload_month")]),
        ["upload_month"],
        videos="count_if(is_tie IS NULL)",
        active_performers="count_if(NOT is_tie)",
        active_ties="count_if(is_tie)",
        new_performers="count_if(NOT is_tie AND earlier = 0)",
        new_ties="count_if(is_tie AND earlier = 0)",
    )
    return monthly_counts.selectExpr(
        "*",
        "sum(new_performers) OVER (ORDER BY upload_month) AS total_performers",
        "sum(new_ties) OVER (ORDER BY upload_month) AS total_ties",
    )
