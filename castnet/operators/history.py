"""Change history and point-in-time queries over the record logs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from castnet.operators.ordered import OrderedGroups
from castnet.operators.reduce import latest, summarize, union_all


def performer_history(records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each performer's profile type and badges.

    Observations are scanned from newest to oldest, and each one's `valid_to` is the time of the
    next state change. The current period has a null `valid_to`.
    """
    observations = records.filter("slug != ''").selectExpr(
        "slug",
        "scraped_at",
        "record_id",
        "site_rank",
        "struct(profile_type, verified, trophy) AS state",
    )
    deduplicated = latest(observations, ["slug", "scraped_at"], ["record_id"])
    with_valid_to = (
        OrderedGroups.of(deduplicated, ["slug"], [desc("scraped_at")])
        .running("following", "min", "struct(scraped_at, state)", inclusive=False)
        .running(
            "valid_to",
            "min",
            "if(following.state <=> state, NULL, following.scraped_at)",
        )
        .rows()
    )
    periods = summarize(
        with_valid_to,
        ["slug", "valid_to", "state"],
        valid_from="min(scraped_at)",
        sightings="count(*)",
        best_rank="min(site_rank)",
    )
    return periods.select(
        "slug", "valid_from", "valid_to", "state.*", "sightings", "best_rank"
    )


def restore_video_ratings(
    video_records: DataFrame, card_records: DataFrame
) -> DataFrame:
    """Backfill each detail record's `rating` from the video's latest rated card at or before it.

    This as-of join unions both logs into one timeline and forward-fills the rating, which avoids
    a many-to-many join between a video's records and its cards.
    """
    details = video_records.filter("url IS NOT NULL").selectExpr(
        "url", "scraped_at", "record_id", "true AS is_detail"
    )
    cards = card_records.filter("url IS NOT NULL AND rating IS NOT NULL").selectExpr(
        "url", "scraped_at", "record_id", "false AS is_detail", "rating"
    )
    events = union_all([details, cards]).distinct()
    timeline = OrderedGroups.of(
        events, ["url"], ["scraped_at", "is_detail", "record_id"]
    )
    card_expr = "if(is_detail, NULL, struct(scraped_at, record_id, rating))"
    rated_details = (
        timeline.running("card", "max", card_expr).rows().filter("is_detail")
    )
    return rated_details.selectExpr(
        "record_id", "url", "scraped_at", "card.rating", "card.scraped_at AS rated_at"
    )
