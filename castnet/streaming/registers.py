"""Tables maintained incrementally from streams of records and captures."""

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from castnet.functions import text, times
from castnet.functions.literals import quote_identifiers, quote
from castnet.operators.clean import filter_complete
from castnet.operators.extract import PERFORMER_FIELDS, VIDEO_CARD_FIELDS
from castnet.operators.pages import classify_pages
from castnet.operators.pairs import count_cooccurrences
from castnet.operators.reduce import RECORD_ORDER, summarize
from castnet.site import DEFAULT_SITE, SiteProfile
from castnet.sources.outputs import OutputFolder
from castnet.streaming.job import StreamJob, append_to, upsert_into

# Number of state buckets for casts, keyed by URL hash. Existing checkpoints depend on this value.
CAST_BUCKETS = 1 << 14

_RECORD_ORDER_EXPR = f"struct({quote_identifiers(RECORD_ORDER)})"


def upsert_performers(records: DataFrame, output: OutputFolder) -> StreamJob:
    """Upsert each slug's latest record and first-seen timestamp into `performers`.

    Records with a null or empty slug are appended to `rejected_sightings`.
    """
    profile_columns = quote_identifiers(
        name for name in PERFORMER_FIELDS if name != "slug"
    )
    performers = summarize(
        records.where("slug != ''"),
        ["slug"],
        newest=f"max_by(struct({profile_columns}, record_id, scraped_at), {_RECORD_ORDER_EXPR})",
        first_seen="min(scraped_at)",
    )
    upsert_job = upsert_into(
        performers.select("slug", "newest.*", "first_seen"),
        ["slug"],
        output,
        "performers",
    )
    rejects_job = append_to(
        records.where("slug IS NULL OR slug = ''"), output, "rejected_sightings"
    )
    return StreamJob([*upsert_job.writers, *rejects_job.writers], upsert_job.result)


def new_videos(cards: DataFrame, output: OutputFolder) -> StreamJob:
    """Maintain `discovered_videos`: each video's first complete card, last-seen time and count."""
    complete_cards = filter_complete(cards, VIDEO_CARD_FIELDS).select(
        "url", *RECORD_ORDER, "listing_url", "title"
    )
    videos = summarize(
        complete_cards.dropDuplicates(["record_id"]),
        ["url"],
        earliest=f"min_by(struct(scraped_at AS first_seen, listing_url, title), {_RECORD_ORDER_EXPR})",
        last_seen="max(scraped_at)",
        sightings="count(*)",
    )
    discovered_videos = videos.select("url", "earliest.*", "last_seen", "sightings")
    return upsert_into(discovered_videos, ["url"], output, "discovered_videos")


def capture_health(
    captures: DataFrame, output: OutputFolder, site: SiteProfile = DEFAULT_SITE
) -> StreamJob:
    """Maintain `capture_health`: total, failed, blocked and end-page fetches by UTC hour and page kind."""
    keys = ["hour_start", "page_kind"]
    fetches = classify_pages(captures, site)
    hourly_metrics = summarize(
        fetches.selectExpr("*", f"{times.utc_hour('fetched_at')} AS hour_start"),
        keys,
        fetches="count(*)",
        failed="count_if(html_bytes IS NULL)",
        blocked=f"count_if(contains(title, {quote(site.blocked_title)}))",
        end_pages="count_if(status = 'end')",
        html_bytes="coalesce(sum(html_bytes), 0)",
    )
    return upsert_into(hourly_metrics, keys, output, "capture_health")


def coappearance_edges(records: DataFrame, output: OutputFolder) -> StreamJob:
    """Maintain `ties`, the co-appearance edges derived from each video's latest cast.

    Casts and edge weights are stored as keyed streaming state. Each micro-batch adds the pairs of
    each new cast and retracts those of the cast it replaces. A call into Python costs far more
    than comparing two casts, so video state is grouped into hash buckets. A micro-batch reads and
    writes only the buckets that contain its videos.
    """
    order_cols = ["scraped", "record_id"]

    # Both functions are nested so they are pickled by value; executors need not import this package.
    def deduplicate_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.sort_values(order_cols).drop_duplicates("url", keep="last")

    def update_cast_state(
        _: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        latest = json.loads(state.get[0]) if state.exists else {}
        old_casts = {}
        for batch in batches:
            for url, *record in zip(
                *(batch[name].tolist() for name in ("url", *order_cols, "members"))
            ):
                if url not in latest or record > latest[url]:
                    old_casts.setdefault(url, latest[url][-1] if url in latest else "")
                    latest[url] = record
        if old_casts:
            state.update((json.dumps(latest),))
        changes = [
            (latest[url][-1], old)
            for url, old in old_casts.items()
            if latest[url][-1] != old
        ]
        if changes:
            casts = [cast for change in changes for cast in change]
            yield pd.DataFrame({"members": casts, "sign": [1, -1] * len(changes)})

    cast_records = records.where("url IS NOT NULL").selectExpr(
        "url",
        "unix_micros(scraped_at) AS scraped",
        "record_id",
        f"array_join({text.cast_slugs('performers')}, ' ') AS members",
    )
    # Deduplicate before the shuffle to avoid skew from videos with very many records.
    videos = cast_records.mapInPandas(deduplicate_batches, cast_records.schema)
    bucketed_videos = videos.selectExpr(
        "*", f"pmod(xxhash64(url), {CAST_BUCKETS}) AS bucket"
    )
    cast_deltas = (
        bucketed_videos.groupBy("bucket")
        .applyInPandasWithState(
            update_cast_state,
            "members string, sign bigint",
            "casts string",
            "append",
            GroupStateTimeout.NoTimeout,
        )
        .selectExpr("split(members, ' ') AS members", "sign")
    )
    edges = count_cooccurrences(cast_deltas, "members", row_weight="sign")
    return upsert_into(edges, ["src", "dst"], output, "ties", gone="weight = 0")
