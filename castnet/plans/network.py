"""Jobs on the performer network, with current cast slugs as nodes and co-appearances as edges."""

from pyspark.sql import DataFrame, SparkSession

from castnet.functions import text
from castnet.graph import estimates, groups, growth, neighbourhoods, paths, walks
from castnet.graph.network import Network
from castnet.operators import catalog, details
from castnet.operators.clean import filter_incomplete
from castnet.operators.extract import extract_performers
from castnet.operators.pairs import count_cooccurrences
from castnet.operators.reduce import CAPTURE_ORDER, latest
from castnet.operators.requests import build_video_detail_urls
from castnet.site import DEFAULT_SITE, SiteProfile
from castnet.sources.outputs import OutputFolder
from castnet.sources.scratch import checkpoint
from castnet.sources.tables import read_captures, read_table


def coappearance_edges(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build an edge for each pair of co-appearing performers, weighted by shared video count.

    Writes `coappearance_edges`.
    """
    edges = count_cooccurrences(_load_casts(spark, data_dir), "members")
    return OutputFolder(spark, output_dir).write("coappearance_edges", edges)


def pages_to_network(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    site: SiteProfile = DEFAULT_SITE,
) -> DataFrame:
    """Build the network from captured pages and join each performer's degree metrics to their rank.

    Writes `network_performers`, `network_ties` and `incomplete_video_pages`.
    """
    captures = read_captures(spark, data_dir)
    records = checkpoint(details.extract_video_details(captures, site))
    videos = details.deduplicate_by_canonical_url(records, "performers")
    network = Network.from_casts(
        videos.selectExpr(f"{text.cast_slugs('performers')} AS members")
    )

    profile_cols = ["slug", "site_rank", "profile_type"]
    order_cols = [*CAPTURE_ORDER, "pos"]
    cards = (
        extract_performers(captures, site)
        .filter("slug != ''")
        .select(*profile_cols, *order_cols)
    )
    profiles = latest(cards, ["slug"], order_cols).select(*profile_cols)
    metrics = network.performers.join(network.degrees, "slug")
    performers = profiles.join(metrics, "slug", "full").fillna(
        0, ["videos", "degree", "strength"]
    )
    tables = {
        "network_performers": performers,
        "network_ties": network.ties,
        "incomplete_video_pages": filter_incomplete(records, details.DETAIL_FIELDS),
    }
    return OutputFolder(spark, output_dir).write_all(tables)["network_performers"]


def network_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the network's size, density and assortativity."""
    records = read_table(spark, data_dir, "performer_records")
    profile_types = catalog.get_current_performers(records, "profile_type")
    return neighbourhoods.network_summary(_load_network(spark, data_dir), profile_types)


def network_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the performers and edges added to the network each month."""
    return growth.network_growth(
        catalog.get_dated_casts(read_table(spark, data_dir, "video_records"))
    )


def network_centrality(
    spark: SparkSession, data_dir: str, *, iterations: int = 20
) -> DataFrame:
    """Compute performer centrality by degree, weighted degree and weighted PageRank."""
    return walks.network_centrality(_load_network(spark, data_dir), iterations)


def network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group performers into connected components."""
    return groups.network_components(_load_network(spark, data_dir))


def network_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each performer's triangle count and local clustering coefficient."""
    return neighbourhoods.network_triangles(_load_network(spark, data_dir))


def network_cores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each performer's core number by k-core decomposition."""
    return groups.network_cores(_load_network(spark, data_dir))


def network_label_communities(
    spark: SparkSession, data_dir: str, *, iterations: int = 10
) -> DataFrame:
    """Detect communities using fast, deterministic label propagation."""
    return groups.label_communities(_load_network(spark, data_dir), iterations)


def network_modularity_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities using modularity optimisation."""
    return groups.modularity_communities(_load_network(spark, data_dir))


def connection_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hop distance from each requested performer to every reachable performer."""
    requests = read_table(spark, data_dir, "connection_requests")
    return paths.connection_distances(_load_network(spark, data_dir), requests)


def connection_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find a shortest path between each requested pair of performers, with the linking videos."""
    requests = read_table(spark, data_dir, "connection_requests")
    return paths.connection_paths(_load_casts(spark, data_dir), requests)


def network_video_search(
    spark: SparkSession, data_dir: str, *, k: int = 20
) -> DataFrame:
    """Recommend videos from each requested performer's neighbourhood by personalised PageRank."""
    seeds = read_table(spark, data_dir, "connection_requests").selectExpr(
        "from_slug AS slug"
    )
    return walks.network_video_search(_load_casts(spark, data_dir), seeds, k)


def related_videos(
    spark: SparkSession, data_dir: str, *, k: int = 10, site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    """Find the top `k` videos by shared performer count for each video lookup."""
    lookups = build_video_detail_urls(
        read_table(spark, data_dir, "video_lookups"), site
    )
    seeds = lookups.selectExpr("page_url AS url")
    return neighbourhoods.related_videos(_load_casts(spark, data_dir), seeds, k)


def suggested_partners(spark: SparkSession, data_dir: str, *, k: int = 5) -> DataFrame:
    """Recommend `k` new partners for each performer, based on their frequent partners."""
    return neighbourhoods.suggested_partners(_load_network(spark, data_dir), k)


def similar_performers(
    spark: SparkSession, data_dir: str, *, min_jaccard: float = 0.5, min_common: int = 3
) -> DataFrame:
    """Find all pairs of performers whose neighbour sets have high Jaccard similarity."""
    return neighbourhoods.similar_performers(
        _load_network(spark, data_dir), min_jaccard, min_common
    )


def approx_closeness(
    spark: SparkSession, data_dir: str, *, sketch_bits: int = estimates.SKETCH_BITS
) -> DataFrame:
    """Estimate each performer's harmonic closeness centrality."""
    return estimates.approx_closeness(_load_network(spark, data_dir), sketch_bits)


def approx_betweenness(
    spark: SparkSession,
    data_dir: str,
    *,
    error: float = 0.01,
    relative_error: float = 0.2,
) -> DataFrame:
    """Estimate each performer's betweenness centrality."""
    return estimates.approx_betweenness(
        _load_network(spark, data_dir), error, relative_error
    )


def approx_separation(
    spark: SparkSession,
    data_dir: str,
    *,
    max_hops: int = 10,
    sketch_bits: int = estimates.SKETCH_BITS,
) -> DataFrame:
    """Estimate the number of performer pairs within each hop distance."""
    return estimates.approx_separation(
        _load_network(spark, data_dir), max_hops, sketch_bits
    )


def _load_casts(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.get_video_casts(read_table(spark, data_dir, "video_records"))


def _load_network(spark: SparkSession, data_dir: str) -> Network:
    return Network.from_casts(_load_casts(spark, data_dir))
