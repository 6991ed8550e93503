"""Linear models of a video's production type and views, using feature hashing.

Hashing needs no vocabulary, so a model has `num_features` weights regardless of author, performer
and tag cardinality, and training is a series of gradient aggregations with no join or shuffle.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from castnet.functions import text, times
from castnet.learning import DEFAULT_CUTOFF
from castnet.operators.catalog import get_current_videos
from castnet.sources.scratch import checkpoint

# Keep this above the number of distinct authors, performers and labels to limit hash collisions.
DEFAULT_FEATURES = 1 << 18
# Training stops when the relative loss improvement falls below this; iterations are not capped.
TOLERANCE = 1e-4
AGE_RESOLUTION = 4

# Ridge penalties, expressed as the number of neutral pseudo-observations per feature.
PRODUCTION_PRIOR = 3.0
VIEWS_PRIOR = 10.0


def predict_production(
    video_records: DataFrame,
    cutoff: str = DEFAULT_CUTOFF,
    num_features: int = DEFAULT_FEATURES,
) -> DataFrame:
    """Return `(url, actual, probability, predicted)` for current videos outside the training set.

    Training uses the labelled videos uploaded before `cutoff`. `probability` refers to the
    `professional` class; it is 0.5 if either class is missing from the training set.
    """
    label_expr = (
        "CASE production WHEN 'professional' THEN 1D WHEN 'homemade' THEN 0D END"
    )
    videos = checkpoint(
        _build_video_features(video_records, cutoff).selectExpr(
            "url",
            "traits",
            f"{label_expr} AS label",
            f"coalesce(is_early AND {label_expr} IS NOT NULL, false) AS is_training",
        )
    )
    train_df = videos.filter("is_training")
    test_df = videos.filter("NOT is_training")
    train_size, has_both_classes = train_df.selectExpr(
        "count(*)", "min(label) < max(label)"
    ).first()
    if has_both_classes:
        hasher = _build_hasher(num_features)
        model = LogisticRegression(**_ridge_params(PRODUCTION_PRIOR, train_size)).fit(
            hasher.transform(train_df)
        )
        test_df = model.transform(hasher.transform(test_df))
    probability = vector_to_array("probability")[1] if has_both_classes else lit(0.5)
    return test_df.withColumn("probability", probability).selectExpr(
        "url",
        "CASE label WHEN 1 THEN 'professional' WHEN 0 THEN 'homemade' END AS actual",
        "probability",
        "if(probability >= 0.5, 'professional', 'homemade') AS predicted",
    )


def predict_video_views(
    video_records: DataFrame,
    cutoff: str = DEFAULT_CUTOFF,
    num_features: int = DEFAULT_FEATURES,
) -> DataFrame:
    """Return `(url, actual_log_views, predicted_log_views)` for uploads on or after `cutoff`.

    The target is ln(1 + views). The model is trained on earlier videos' cast, labels, author and
    age at scrape time; view and like counts are not used as features.
    """
    age_days = f"greatest(datediff({times.utc_day('scraped_at')}, upload_day), 0)"
    # Feature values are term frequencies, so repeat the term to encode the log of the age.
    age_terms = f"array_repeat('age', int(round({AGE_RESOLUTION} * log1p({age_days}))))"
    videos = checkpoint(
        _build_video_features(video_records, cutoff)
        .filter("upload_day IS NOT NULL")
        .selectExpr(
            "url",
            "is_early",
            f"traits || array('production:' || coalesce(production, '')) || {age_terms} AS traits",
            "if(accurate_views >= 0, log1p(accurate_views), NULL) AS label",
        )
    )
    train_df = videos.filter("is_early AND label IS NOT NULL")
    test_df = videos.filter("NOT is_early")
    train_size, mean, stddev = train_df.selectExpr(
        "count(*)", "avg(label)", "stddev(label)"
    ).first()
    if stddev:
        hasher = _build_hasher(num_features)
        # The solver divides the penalty by the standard deviation of the target.
        estimator = LinearRegression(
            solver="l-bfgs", **_ridge_params(VIEWS_PRIOR * stddev, train_size)
        )
        test_df = estimator.fit(hasher.transform(train_df)).transform(
            hasher.transform(test_df)
        )
    else:
        test_df = test_df.withColumn("prediction", lit(mean or 0.0))
    return test_df.selectExpr(
        "url", "label AS actual_log_views", "prediction AS predicted_log_views"
    )


def _build_video_features(video_records: DataFrame, cutoff: str) -> DataFrame:
    """Return the current videos with `upload_day`, `is_early` and `traits` such as `tag:harbor`."""
    columns = "author performers categories tags duration upload_date production accurate_views"
    feature_exprs = {
        "author": "array_compact(array(author))",
        "performer": text.cast_slugs("performers"),
        "category": text.normalize_labels("categories"),
        "tag": text.normalize_labels("tags"),
        "cast-size": f"array(least(size({text.cast_slugs('performers')}), 6))",
        "length": f"array_compact(array(int(2 * log2(1D + {times.parse_duration('duration')}))))",
    }
    term_exprs = (
        f"transform({values}, x -> '{prefix}:' || x)"
        for prefix, values in feature_exprs.items()
    )
    return get_current_videos(video_records, *columns.split()).selectExpr(
        "*",
        f"{times.extract_first_date('upload_date')} AS upload_day",
        f"upload_day < DATE'{date.fromisoformat(cutoff)}' AS is_early",
        f"concat({', '.join(term_exprs)}) AS traits",
    )


def _build_hasher(num_features: int) -> HashingTF:
    return HashingTF(inputCol="traits", outputCol="features", numFeatures=num_features)


def _ridge_params(prior: float, train_size: int) -> dict:
    """Return ridge parameters. Standardisation is off, so rare features shrink more."""
    return {
        "regParam": prior / train_size,
        "standardization": False,
        "maxIter": 2**31 - 1,
        "tol": TOLERANCE,
    }
