"""Build the current catalogue from the record logs, as relational tables and a property graph."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from castnet.functions import numbers, payloads, text, times
from castnet.functions.literals import evaluate_once, quote
from castnet.operators.reduce import RECORD_ORDER, latest, summarize, union_all
from castnet.site import DEFAULT_SITE, SiteProfile
from castnet.sources.scratch import stage

# The relational model: each table's primary key, and foreign keys as (table, column, parent table).
TABLE_KEYS = {
    "performers": ("slug",),
    "videos": ("url",),
    "video_cast": ("url", "target_key"),
    "video_categories": ("url", "target_key"),
    "video_tags": ("url", "target_key"),
}
BRIDGE_TABLES = {
    "cast": "video_cast",
    "category": "video_categories",
    "tag": "video_tags",
}
TABLE_FOREIGN_KEYS = (
    *((bridge, "url", "videos") for bridge in BRIDGE_TABLES.values()),
    ("video_cast", "target_key", "performers"),
)

GRAPH_KEYS = {"vertices": ("id",)}
GRAPH_FOREIGN_KEYS = (("edges", "src", "vertices"), ("edges", "dst", "vertices"))

_DIRECTORY_ENTRY_SCHEMA = """
    star struct<star_name string, star_url string, gender string, videos_count_all string>"""


class IntegrityError(Exception):
    """Output tables violate a primary or foreign key, or do not match the data that was written."""


def get_current_videos(records: DataFrame, *columns: str) -> DataFrame:
    """Return each video's latest record, projected to `url`, `RECORD_ORDER` and `columns` if given."""
    projected = records.select("url", *RECORD_ORDER, *columns) if columns else records
    return latest(projected.filter("url IS NOT NULL"), ["url"], RECORD_ORDER)


def get_current_performers(records: DataFrame, *columns: str) -> DataFrame:
    """Return each performer's latest record; see `get_current_videos`."""
    projected = records.select("slug", *RECORD_ORDER, *columns) if columns else records
    return latest(projected.filter("slug != ''"), ["slug"], RECORD_ORDER)


def get_video_casts(records: DataFrame) -> DataFrame:
    """Return `(url, members)` for each current video, where `members` is the sorted cast slugs."""
    videos = get_current_videos(records, "performers")
    return videos.selectExpr("url", f"{text.cast_slugs('performers')} AS members")


def get_dated_casts(records: DataFrame) -> DataFrame:
    """Return `(url, upload_day, members)` for current videos with a non-null upload day."""
    videos = get_current_videos(records, "upload_date", "performers").selectExpr(
        "url",
        f"{times.extract_first_date('upload_date')} AS upload_day",
        f"{text.cast_slugs('performers')} AS members",
    )
    return videos.filter("upload_day IS NOT NULL")


def normalize_catalog(
    performer_records: DataFrame,
    video_records: DataFrame,
    site: SiteProfile = DEFAULT_SITE,
) -> dict[str, DataFrame]:
    """Build the normalized tables listed in `TABLE_KEYS`.

    A cast member without a performer record gets a stub, so that no bridge row is orphaned.
    """
    videos = stage(get_current_videos(video_records))
    video_cast = stage(_build_bridge_table(videos, "performers", text.slug))
    performers = get_current_performers(performer_records).join(
        video_cast.selectExpr("target_key AS slug").distinct(), "slug", "full"
    )
    suffixes = {"K": 1000, **site.count_suffixes}
    return {
        "performers": performers.selectExpr("*", "record_id IS NULL AS is_stub"),
        "videos": videos.selectExpr(
            "url",
            "title",
            "author",
            "production",
            f"{times.parse_duration('duration')} AS duration_seconds",
            f"{times.extract_first_date('upload_date')} AS upload_day",
            f"{numbers.parse_abbreviated_count('views_text', suffixes)} AS shown_views",
            "accurate_views",
            f"{numbers.parse_abbreviated_count('likes', suffixes)} AS shown_likes",
            f"{numbers.grouped_integer('accurate_likes')} AS accurate_likes",
            "img_url",
            *RECORD_ORDER,
        ),
        "video_cast": video_cast,
        "video_categories": _build_bridge_table(videos, "categories", text.label),
        "video_tags": _build_bridge_table(videos, "tags", text.label),
    }


def build_property_graph(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Build `vertices (id, label, caption)` and `edges (src, dst, type)` from `normalize_catalog` output."""
    authored_videos = tables["videos"].filter("author != ''")

    def build_vertices(
        label: str, df: DataFrame, key: str, caption: str | None = None
    ) -> DataFrame:
        return df.selectExpr(
            f"'{label}:' || {key} AS id",
            f"'{label}' AS label",
            f"{caption or key} AS caption",
        )

    def build_edges(edge_type: str, df: DataFrame, src: str, dst: str) -> DataFrame:
        return df.selectExpr(f"{src} AS src", f"{dst} AS dst", f"'{edge_type}' AS type")

    video_id = "'Video:' || url"
    all_vertices = [
        build_vertices("Video", tables["videos"], "url", caption="nullif(title, '')"),
        build_vertices("Performer", tables["performers"], "slug"),
        build_vertices("Category", tables["video_categories"], "target_key").distinct(),
        build_vertices("Tag", tables["video_tags"], "target_key").distinct(),
        build_vertices("Author", authored_videos, "author").distinct(),
    ]
    all_edges = [
        build_edges(
            "APPEARS_IN", tables["video_cast"], "'Performer:' || target_key", video_id
        ),
        build_edges("UPLOADED", authored_videos, "'Author:' || author", video_id),
        build_edges(
            "IN_CATEGORY",
            tables["video_categories"],
            video_id,
            "'Category:' || target_key",
        ),
        build_edges("HAS_TAG", tables["video_tags"], video_id, "'Tag:' || target_key"),
    ]
    return {"vertices": union_all(all_vertices), "edges": union_all(all_edges)}


def union_graph_elements(
    vertices: DataFrame, edges: DataFrame, *leading_cols: str
) -> DataFrame:
    """Union a property graph's vertices and edges into one table, with `leading_cols` first."""
    vertex_cols = (
        "'vertex' AS element_kind",
        "label AS element_type",
        "id AS src",
        "'' AS dst",
    )
    edge_cols = "'edge' AS element_kind", "type AS element_type", "src", "dst"
    return union_all(
        [
            vertices.selectExpr(*leading_cols, *vertex_cols, "caption"),
            edges.selectExpr(*leading_cols, *edge_cols),
        ]
    )


def check_integrity(
    tables: Mapping[str, DataFrame],
    primary_keys: Mapping[str, Sequence[str]],
    foreign_keys: Sequence[tuple[str, str, str]],
) -> None:
    """Raise `IntegrityError` on duplicate primary keys or orphaned foreign keys.

    Every defined or referenced key must be defined exactly once, so a single aggregation can check
    all tables. Unlike a join, it is unaffected by key skew. Only 128-bit hashes of the keys are
    shuffled.
    """

    def hash_keys(
        table: str, columns: Sequence[str], parent: str, is_primary: int
    ) -> DataFrame:
        key = ", ".join(f"string({column})" for column in columns)
        hash_cols = f"xxhash64(0, {key}) AS low", f"xxhash64(1, {key}) AS high"
        return tables[table].selectExpr(
            f"{quote(parent)} AS owner", *hash_cols, f"{is_primary} AS defines"
        )

    definitions = [
        hash_keys(table, columns, table, 1) for table, columns in primary_keys.items()
    ]
    references = [
        hash_keys(table, [column], parent, 0) for table, column, parent in foreign_keys
    ]
    all_keys = union_all(definitions + references)
    counts = summarize(all_keys, ["owner", "low", "high"], defined="sum(defines)")
    violations = summarize(
        counts.filter("defined != 1"),
        ["owner"],
        repeated="count_if(defined > 1)",
        absent="count_if(defined = 0)",
    ).take(len(tables))
    if violations:
        messages = (
            f"{row.owner}: {row.repeated} repeated and {row.absent} absent keys"
            for row in violations
        )
        raise IntegrityError("; ".join(sorted(messages)))


def parse_directory(entries: DataFrame) -> DataFrame:
    """Parse each directory entry's JSON `payload` into columns. Invalid ones get a null `star_name`."""
    parsed_json = payloads.parse_json_values("payload", _DIRECTORY_ENTRY_SCHEMA)
    star = f"{payloads.extract_single_object('_json')}.star"
    return entries.selectExpr("*", f"{evaluate_once(parsed_json)} AS _json").selectExpr(
        "* EXCEPT (_json)",
        f"{star}.star_name AS star_name",
        f"{star}.star_url AS url",
        f"{star}.gender AS gender",
        f"{numbers.parse_integer(f'{star}.videos_count_all', 'int')} AS videos_count",
    )


def get_latest_directory_entries(directory: DataFrame) -> DataFrame:
    """Return the latest `parse_directory` entry for each name, with its entry count in `entries`."""
    latest_by_name = summarize(
        directory.filter("star_name IS NOT NULL"),
        ["star_name"],
        entry="max_by(struct(entry_id, url, gender, videos_count), entry_id)",
        entries="count(*)",
    )
    return latest_by_name.select("star_name", "entry.*", "entries")


def _build_bridge_table(
    videos: DataFrame, array_col: str, normalize: Callable[[str], str]
) -> DataFrame:
    """Explode an array into `(url, target_key, pos)`, keeping each normalized value's first position."""
    entry = f"struct({normalize('value')} AS target_key, pos AS pos)"
    entries = videos.selectExpr(
        "url", f"sort_array(transform({array_col}, (value, pos) -> {entry})) AS e"
    )
    is_first = (
        "x.target_key != '' AND x.target_key IS DISTINCT FROM get(e, i - 1).target_key"
    )
    return entries.selectExpr("url", f"inline(filter(e, (x, i) -> {is_first}))")
