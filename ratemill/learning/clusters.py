"""K-means clustering of currency pairs by return behaviour, such as pegged, calm, volatile or trending."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratemill.domain import PAIR_COLUMNS
from ratemill.learning.returns import compute_clipped_returns
from ratemill.models.series import read_series
from ratemill.sources.scratch import materialize_with_count

FEATURE_COLUMNS = ("rising_share", "flat_share", "volatility")


def compute_pair_features(series_df: DataFrame, min_returns: int = 30) -> DataFrame:
    """Compute the fractions of positive and zero returns, and the volatility, for each pair with enough returns."""
    log_return = F.col("log_return")
    features_df = (
        compute_clipped_returns(series_df)
        .groupBy(*PAIR_COLUMNS)
        .agg(
            F.count("*").alias("returns"),
            (F.count_if(log_return > 0.0) / F.count("*")).alias("rising_share"),
            (F.count_if(log_return == 0.0) / F.count("*")).alias("flat_share"),
            F.stddev_pop(log_return).alias("volatility"),
        )
    )
    return features_df.filter(F.col("returns") >= min_returns).drop("returns")


def cluster_by_traits(
    features_df: DataFrame, num_clusters: int = 5, seed: int = 1
) -> DataFrame:
    """Add a `cluster_id` by running k-means on the features scaled to unit variance. Constant features are ignored."""
    features_df, num_pairs = materialize_with_count(features_df)
    if not num_pairs:
        return features_df.withColumn("cluster_id", F.lit(0))
    stddevs = features_df.agg(
        *[
            F.when(F.min(name) < F.max(name), F.stddev_pop(name))
            for name in FEATURE_COLUMNS
        ]
    ).first()
    scaled_cols = [
        F.col(name) / stddev if stddev else F.lit(0.0)
        for name, stddev in zip(FEATURE_COLUMNS, stddevs, strict=True)
    ]
    vectors_df = features_df.withColumn(
        "features", array_to_vector(F.array(*scaled_cols))
    )
    model = KMeans(
        k=num_clusters, seed=seed, maxIter=100, tol=5e-3, predictionCol="cluster_id"
    ).fit(vectors_df)
    return model.transform(vectors_df).drop("features")


def cluster_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the pairs in `data_dir` into five clusters by return behaviour."""
    return cluster_by_traits(compute_pair_features(read_series(spark, data_dir)))
