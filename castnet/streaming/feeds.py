"""Streaming feeds that emit performers, videos and photos as their listing pages arrive."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from castnet.functions import urls
from castnet.functions.literals import alias_columns, quote_identifiers
from castnet.operators import extract
from castnet.operators import requests as planning
from castnet.operators.details import (
    DETAIL_FIELDS,
    join_details,
    extract_linked_video_details,
)
from castnet.operators.listings import extract_album_contents, follow_albums
from castnet.operators.pages import distinct_captures
from castnet.operators.reduce import union_all
from castnet.operators.skew import prefilter_by_keys, salted_join
from castnet.site import DEFAULT_SITE, SiteProfile
from castnet.sources.outputs import OutputFolder
from castnet.sources.scratch import stage
from castnet.sources.versioned import VersionedTable
from castnet.streaming.job import StreamJob, append_to, build_checkpointed_writer

# Detail fields the video feed adds to each card, unless the full detail record is requested.
CARD_DETAILS = ("author", "upload_date", "accurate_views", "performers")
REQUESTS_PER_LISTING = 16

_EXTRACTORS = {
    "performers": extract.extract_performers,
    "videos": extract.extract_video_cards,
    "photos": extract.extract_albums,
}
_PLANNERS = {
    "performers": planning.performer_listing_plans,
    "videos": planning.video_listing_plans,
    "photos": planning.album_listing_plans,
}


def stream_listing(
    captures: DataFrame, kind: str, site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    """Extract entries from incoming listings of one kind: `performers`, `videos` or `photos`.

    Refetches of a page are processed again; repeated deliveries of one fetch are deduplicated.
    """
    return _EXTRACTORS[kind](captures, site, distinct_captures)


def performer_feed(
    captures: DataFrame, output: OutputFolder, site: SiteProfile = DEFAULT_SITE
) -> StreamJob:
    """Append complete cards from incoming performer listings to `performer_feed`."""
    cards = stream_listing(captures, "performers", site)
    records = cards.select(
        "page_id", "pos", "page_url", "fetched_at", *extract.PERFORMER_FIELDS
    )
    return append_to(records, output, "performer_feed")


def video_feed(
    captures: DataFrame,
    stored: DataFrame,
    output: OutputFolder,
    site: SiteProfile = DEFAULT_SITE,
    full_data: bool = False,
) -> StreamJob:
    """Append incoming video cards to `video_feed`, enriched with details from `stored` captures.

    With `full_data`, each card is replaced by the full detail record for its `page_url`. The stored
    pages are parsed once when the job is built, rather than in every micro-batch.
    """
    detail_fields = DETAIL_FIELDS if full_data else CARD_DETAILS
    card_fields = ("page_url",) if full_data else extract.VIDEO_CARD_FIELDS
    details = stage(
        extract_linked_video_details(stored, site).select(
            "page_url", "status", *detail_fields
        )
    )
    cards = stream_listing(captures, "videos", site).selectExpr(
        "page_id", "pos", "url AS page_url", *(() if full_data else card_fields)
    )

    def enrich_cards(batch: DataFrame) -> DataFrame:
        return _with_details(batch, details).select(
            "page_id", "pos", *card_fields, "status", *detail_fields
        )

    return _append_joined(cards, enrich_cards, output, "video_feed")


def photo_feed(
    captures: DataFrame,
    stored: DataFrame,
    output: OutputFolder,
    site: SiteProfile = DEFAULT_SITE,
) -> StreamJob:
    """Look up incoming albums in the `stored` captures and append their photos to `photo_feed`."""
    contents = stage(extract_album_contents(stored, site))
    albums = stream_listing(captures, "photos", site).select(
        "page_id", "pos", "album_url"
    )

    def join_photos(batch: DataFrame) -> DataFrame:
        return _with_photos(batch, contents).selectExpr(
            "page_id",
            "pos AS album_pos",
            "preview_pos",
            "album_url",
            "preview_url",
            "photo_url",
        )

    return _append_joined(albums, join_photos, output, "photo_feed")


def request_feeds(
    captures: DataFrame,
    stored: DataFrame,
    requests: DataFrame,
    output: OutputFolder,
    site: SiteProfile = DEFAULT_SITE,
) -> StreamJob:
    """Serve each request with `infinity` set from the incoming pages of its listing.

    Full records are appended to `requested_performers`, `requested_videos` and
    `requested_photos`. Video rows contain a `card`, plus `status` and detail fields if the request
    sets `full_data`. The job's result is the union of all three tables' items, with their `item_url`.
    """
    requests = requests.filter("infinity")
    request_options = requests.select("request_id", "kind", "full_data")
    plans = union_all([planner(requests, site) for planner in _PLANNERS.values()])
    plans = stage(plans.join(request_options, "request_id"))
    details = stage(extract_linked_video_details(stored, site))
    contents = stage(extract_album_contents(stored, site))
    position_fields = "request_id", "kind", "page_id", "page_num", "pos"
    detail_fields = "status", *DETAIL_FIELDS

    def join_requests(entries: DataFrame) -> DataFrame:
        joined = salted_join(entries, plans, ["listing"], fan_out=REQUESTS_PER_LISTING)
        return joined.filter(
            "page_num BETWEEN first_page AND coalesce(last_page, page_num)"
        )

    def process_performers(batch: DataFrame) -> DataFrame:
        fields = extract.PERFORMER_FIELDS
        return join_requests(batch).selectExpr(
            *position_fields, "0 AS preview_pos", "url AS item_url", *fields
        )

    def process_videos(batch: DataFrame) -> DataFrame:
        card_expr = f"struct({quote_identifiers(extract.VIDEO_CARD_FIELDS)}) AS card"
        cards = batch.selectExpr(
            "listing", "page_num", "page_id", "pos", card_expr, "url AS page_url"
        )
        detail_exprs = (
            f"if(full_data, {field}, NULL) AS {field}" for field in detail_fields
        )
        return join_requests(_with_details(cards, details)).selectExpr(
            *position_fields,
            "0 AS preview_pos",
            "page_url AS item_url",
            "card",
            *detail_exprs,
        )

    def process_photos(batch: DataFrame) -> DataFrame:
        return join_requests(_with_photos(batch, contents)).selectExpr(
            *position_fields,
            "preview_pos",
            "photo_url AS item_url",
            "album_url",
            "preview_url",
        )

    pagination_exprs = {
        "listing": urls.page_prefix("page_url"),
        "page_num": urls.page_number("page_url"),
    }
    jobs = {
        kind: _append_joined(
            stream_listing(captures, kind, site).selectExpr(
                "*", *alias_columns(pagination_exprs)
            ),
            process,
            output,
            f"requested_{kind}",
        )
        for kind, process in {
            "performers": process_performers,
            "videos": process_videos,
            "photos": process_photos,
        }.items()
    }

    def read_items(kind: str) -> DataFrame:
        extra_fields = detail_fields if kind == "videos" else ()
        return (
            jobs[kind]
            .result()
            .select(*position_fields, "preview_pos", "item_url", *extra_fields)
        )

    writers = [writer for job in jobs.values() for writer in job.writers]
    return StreamJob(writers, lambda: union_all([read_items(kind) for kind in jobs]))


def _with_details(cards: DataFrame, details: DataFrame) -> DataFrame:
    return join_details(
        cards, prefilter_by_keys(details, "page_url", cards, "page_url")
    )


def _with_photos(albums: DataFrame, contents: DataFrame) -> DataFrame:
    return follow_albums(
        albums, prefilter_by_keys(contents, "album_url", albums, "album_url")
    )


def _append_joined(
    stream: DataFrame,
    join_fn: Callable[[DataFrame], DataFrame],
    output: OutputFolder,
    name: str,
) -> StreamJob:
    """Apply `join_fn` to each micro-batch and append the result to the table `name`.

    Unlike a stream-static join, a per-batch join can detect and salt hot keys, and filter the
    static side to the batch's join keys before the shuffle.
    """
    schema = join_fn(output.spark.createDataFrame([], stream.schema).limit(0)).schema
    table = VersionedTable(output.spark, output.path(name), schema)

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        try:
            # Materialize even on replay: state is only saved if the whole batch is evaluated.
            batch.persist().count()
            table.commit(join_fn(batch), batch_id)
        finally:
            batch.unpersist()

    return StreamJob(
        [build_checkpointed_writer(stream, output, name).foreachBatch(append_batch)],
        table.read,
    )
