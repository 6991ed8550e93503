"""Link prediction for new partnerships, based on historical triadic closure rates.

Each common neighbour of two unconnected performers is an intermediary that may lead to a new edge.
Closure rates are estimated from the year before the cut-off for each intermediary class, defined
by the number of videos shared with the performer and the intermediary's degree. A pair's rate is
the sum of its intermediaries' rates.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from castnet.graph.network import Network
from castnet.learning import DEFAULT_CUTOFF
from castnet.operators.overlap import find_top_overlaps
from castnet.operators.reduce import summarize, union_all
from castnet.operators.skew import salted_join
from castnet.sources.scratch import checkpoint, stage

TRAINING_PERIOD = timedelta(days=365)
# Smoothing prior: an intermediary gives a performer one new partner per this many periods.
PRIOR_PERIODS = 10
# Rates are summed as integers, so equal scores tie exactly regardless of summation order.
RATE_SCALE = 10**9

_INTERMEDIARY_KEYS = ["closeness", "popularity"]


def predict_partnerships(
    casts: DataFrame, cutoff: str = DEFAULT_CUTOFF, k: int = 10
) -> DataFrame:
    """Return `(slug, seq, candidate, score)`: each non-isolated performer's top `k` new partners.

    `casts` is the output of `get_dated_casts`; only videos before `cutoff` are read. `score` is the
    probability of a first shared video within a year. The top `k` is exact over all candidates
    with a common neighbour.
    """
    cutoff_date = date.fromisoformat(cutoff)
    casts = checkpoint(casts.filter(f"upload_day < DATE'{cutoff_date}'"))
    current = Network.from_casts(casts)
    previous = Network.from_casts(
        casts.filter(f"upload_day < DATE'{cutoff_date - TRAINING_PERIOD}'")
    )

    # Safe to broadcast: there are at most 4 x 64 intermediary classes.
    arc_stats = _classify_intermediaries(current).join(
        broadcast(_count_triadic_closures(previous, current)),
        _INTERMEDIARY_KEYS,
        "left",
    )
    prior = f"{PRIOR_PERIODS} * partners"
    rate = f"(coalesce(introduced, 0) + 1) / (coalesce(chances, 0) + {prior})"
    weighted_neighbors = arc_stats.selectExpr(
        "src AS owner",
        "dst AS item",
        f"ceil({rate} * {RATE_SCALE}) AS weight",
        "true AS is_seed",
    )
    excluded_pairs = current.arcs_and_loops.selectExpr("src AS owner", "dst AS other")
    return find_top_overlaps(weighted_neighbors, k, excluded_pairs).selectExpr(
        "owner AS slug",
        "seq",
        "other AS candidate",
        f"-expm1(-score / {RATE_SCALE}) AS score",
    )


def _classify_intermediaries(network: Network) -> DataFrame:
    """Annotate each directed edge with the degree (`partners`) and intermediary class of `dst`."""
    dst_degrees = network.degrees.selectExpr("slug AS dst", "degree AS partners")
    return network.hubs.join(network.arcs, dst_degrees, ["dst"]).selectExpr(
        "src",
        "dst",
        "partners",
        "least(length(bin(weight)), 4) AS closeness",
        "length(bin(partners)) AS popularity",
    )


def _count_triadic_closures(previous: Network, current: Network) -> DataFrame:
    """Count possible (`chances`) and observed (`introduced`) closures per intermediary class.

    Possible closures are derived from degrees. Observed ones are found from the new edges, starting
    at the lower-degree endpoint, so a hub's neighbour pairs are never enumerated.
    """
    arcs = checkpoint(_classify_intermediaries(previous))
    new_edges = current.ties.join(previous.ties, ["src", "dst"], "left_anti")
    should_swap = "at_src.degree > at_dst.degree"
    oriented_edges = previous.with_ends(new_edges, previous.degrees).selectExpr(
        f"if({should_swap}, dst, src) AS src", f"if({should_swap}, src, dst) AS other"
    )
    class_expr = f"struct({', '.join(_INTERMEDIARY_KEYS)})"
    closing_arcs = arcs.selectExpr("src AS other", "dst", f"{class_expr} AS other_kind")
    wedges = salted_join(
        stage(salted_join(arcs, oriented_edges, ["src"])),
        closing_arcs,
        ["other", "dst"],
    )
    closures = wedges.selectExpr(
        f"inline(array({class_expr}, other_kind))", "1 AS introduced"
    )
    return summarize(
        union_all(
            [closures, arcs.selectExpr(*_INTERMEDIARY_KEYS, "partners - 1 AS chances")]
        ),
        _INTERMEDIARY_KEYS,
        introduced="sum(introduced)",
        chances="sum(double(chances))",
    )
