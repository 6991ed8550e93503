"""Daily change feed for the catalogue's property graph."""

from pyspark.sql import DataFrame

from castnet.functions import text, times
from castnet.operators.reduce import RECORD_ORDER, latest, summarize, union_all
from castnet.sources.scratch import stage

LOAD_DAY_EXPR = f"{times.utc_day('scraped_at')} AS load_day"

# Neighbour label -> (edge type, whether the edge points to the video, neighbour keys expression).
_NEIGHBOUR_SPECS = {
    "Performer": ("APPEARS_IN", True, text.cast_slugs("performers")),
    "Author": ("UPLOADED", True, "filter(array(author), name -> name != '')"),
    "Category": ("IN_CATEGORY", False, text.normalize_labels("categories")),
    "Tag": ("HAS_TAG", False, text.normalize_labels("tags")),
}


def compute_graph_changes(
    performer_records: DataFrame, video_records: DataFrame
) -> dict[str, DataFrame]:
    """Return daily changes to the `vertices` and `edges` of `build_property_graph`.

    Each row has a `load_day` and a `change_type`: `added`, `removed` or, for a video's caption,
    `updated`. The graph for a UTC day covers all records scraped through that day. Daily snapshots
    are never materialized: each video is diffed against its previous state, and the other vertices
    are reference counted. Every window partition holds at most one row per day.
    """
    neighbour_arrays = ", ".join(
        f"transform({keys_expr}, key -> struct('{label}' AS label, key AS key, '{edge_type}' AS type, "
        f"{is_incoming} AS inward))"
        for label, (edge_type, is_incoming, keys_expr) in _NEIGHBOUR_SPECS.items()
    )
    tracked_columns = "title", "author", "performers", "categories", "tags"
    dated_records = video_records.selectExpr(
        "url", LOAD_DAY_EXPR, *RECORD_ORDER, *tracked_columns
    )
    daily_states = latest(
        dated_records.filter("url IS NOT NULL"), ["url", "load_day"], RECORD_ORDER
    ).selectExpr(
        "'Video:' || url AS video",
        "load_day",
        f"struct(nullif(title, '') AS caption, concat({neighbour_arrays}) AS links) AS new",
    )
    previous_state_expr = "lag(new) OVER (PARTITION BY video ORDER BY load_day) AS old"
    transitions = stage(daily_states.selectExpr("*", previous_state_expr))

    video_changes = transitions.filter(
        "old IS NULL OR new.caption IS DISTINCT FROM old.caption"
    ).selectExpr(
        "load_day",
        "if(old IS NULL, 'added', 'updated') AS change_type",
        "video AS id",
        "'Video' AS label",
        "new.caption",
    )
    added_links_expr = "coalesce(array_except(new.links, old.links), new.links)"
    link_deltas = transitions.selectExpr(
        "video",
        "load_day",
        f"stack(2, 1, {added_links_expr}, -1, array_except(old.links, new.links)) AS (sign, links)",
    ).selectExpr("video", "load_day", "sign", "inline(links)")
    change_type = "if(sign > 0, 'added', 'removed') AS change_type"
    neighbour_id = "label || ':' || key"
    edge_changes = link_deltas.selectExpr(
        "load_day",
        change_type,
        f"if(inward, {neighbour_id}, video) AS src",
        f"if(inward, video, {neighbour_id}) AS dst",
        "type",
    )

    performer_refs = performer_records.filter("slug != ''").selectExpr(
        "'Performer' AS label", "slug AS key", LOAD_DAY_EXPR, "1 AS sign"
    )
    daily_deltas = summarize(
        union_all([link_deltas, performer_refs]),
        ["label", "key", "load_day"],
        sign="sum(sign)",
    )
    neighbour_changes = (
        daily_deltas.selectExpr(
            "*", "sum(sign) OVER (PARTITION BY label, key ORDER BY load_day) AS uses"
        )
        .filter("(uses > 0) != (uses - sign > 0)")
        .selectExpr(
            "load_day",
            change_type,
            f"{neighbour_id} AS id",
            "label",
            "if(sign > 0, key, NULL) AS caption",
        )
    )
    return {
        "vertices": video_changes.unionByName(neighbour_changes),
        "edges": edge_changes,
    }
