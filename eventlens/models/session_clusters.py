"""Cluster sessions by entry count, duration and error rate."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from eventlens.functions.times import SECOND_MS, elapsed_millis
from eventlens.plans.sessions.building import ENTRY_COLUMNS
from eventlens.session import run_concurrently
from eventlens.sources.scratch import stage_and_count


def session_profiles(entries: DataFrame) -> DataFrame:
    """Compute each session's entry count, duration and error rate, deduplicating redeliveries."""
    return (
        entries.select(ENTRY_COLUMNS)
        .distinct()
        .groupBy("session_id")
        .agg(
            count("*").alias("n_entries"),
            elapsed_millis(F.min("timestamp_ms"), F.max("timestamp_ms")).alias(
                "length_ms"
            ),
            (count_if(col("status") == "error") / count("*")).alias("error_share"),
            F.max("session_start").alias("has_start"),
        )
        .filter("has_start")
        .drop("has_start")
    )


def cluster_sessions(profiles: DataFrame, k: int = 4, n_init: int = 4) -> DataFrame:
    """Add ``cluster_no`` by running k-means on the standardized profiles.

    K-means can converge to a poor local optimum, so the best of ``n_init`` seeded runs is kept.
    """
    profiles, n_sessions = stage_and_count(profiles, "profiles")
    if n_sessions < 2:
        return profiles.withColumn("cluster_no", lit(0))
    features_df = _with_scaled_features(profiles)

    def fit(seed: int) -> KMeansModel:
        kmeans = KMeans(
            k=k, seed=seed, maxIter=50, tol=1e-2, predictionCol="cluster_no"
        )
        return kmeans.fit(features_df)

    models = run_concurrently(
        profiles.sparkSession, (partial(fit, seed) for seed in range(n_init))
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).select(*profiles.columns, "cluster_no")


def _with_scaled_features(profiles: DataFrame) -> DataFrame:
    features = {
        "size": log1p("n_entries"),
        "length": log1p(col("length_ms") / SECOND_MS),
        "errors": col("error_share"),
    }
    stats = profiles.select(
        *(
            struct(avg(expr), stddev_pop(expr)).alias(name)
            for name, expr in features.items()
        )
    ).first()

    def standardize(name: str) -> Column:
        mean, stddev = stats[name]
        return (features[name] - mean) / stddev if stddev else lit(0.0)

    scaled_df = profiles.withColumns({name: standardize(name) for name in features})
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(
        scaled_df
    )
