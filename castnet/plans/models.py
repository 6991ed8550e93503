"""Machine learning jobs on the catalog. Predictors train on videos uploaded before `cutoff`."""

from pyspark.sql import DataFrame, SparkSession

from castnet.graph.network import Network
from castnet.learning import DEFAULT_CUTOFF, embeddings, partnerships, videos
from castnet.operators.catalog import get_dated_casts, get_video_casts
from castnet.sources.tables import read_table


def predict_production(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: str = DEFAULT_CUTOFF,
    num_features: int = videos.DEFAULT_FEATURES,
) -> DataFrame:
    """Classify videos as professional or homemade so the search facet covers unlabeled videos."""
    records = read_table(spark, data_dir, "video_records")
    return videos.predict_production(records, cutoff, num_features)


def predict_video_views(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: str = DEFAULT_CUTOFF,
    num_features: int = videos.DEFAULT_FEATURES,
) -> DataFrame:
    """Predict view counts to identify new videos that outperform expectations."""
    records = read_table(spark, data_dir, "video_records")
    return videos.predict_video_views(records, cutoff, num_features)


def predict_partnerships(
    spark: SparkSession, data_dir: str, *, cutoff: str = DEFAULT_CUTOFF, k: int = 10
) -> DataFrame:
    """Predict future performer collaborations using link prediction on the historical network."""
    casts = get_dated_casts(read_table(spark, data_dir, "video_records"))
    return partnerships.predict_partnerships(casts, cutoff, k)


def performer_embeddings(
    spark: SparkSession, data_dir: str, *, dimensions: int = 64, seed: int = 0
) -> DataFrame:
    """Train performer embeddings for similarity search and as features for downstream models."""
    network = Network.from_casts(
        get_video_casts(read_table(spark, data_dir, "video_records"))
    )
    return embeddings.performer_embeddings(network, dimensions, seed=seed)
