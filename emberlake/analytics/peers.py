"""Peer groups of countries with a similar fuel mix."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlake.analytics.rollups import FUEL_SHARES, fuel_mix
from emberlake.sources.scratch import materialize


def fuel_mix_clusters(
    snapshot: DataFrame, num_clusters: int = 5, seed: int = 1
) -> DataFrame:
    """Return each ISO code's fuel shares across all years and its k-means ``cluster`` based on those shares."""
    mixes = (
        fuel_mix(snapshot, by=["iso_code"])
        .filter(F.col("fuel_co2") > 0)
        .drop("fuel_co2")
        .na.drop()
    )
    features = materialize(mixes).withColumn(
        "shares", array_to_vector(F.array(*FUEL_SHARES))
    )
    if features.isEmpty():
        return features.drop("shares").withColumn("cluster", F.lit(0))
    # The default block solver fails if there are fewer distinct mixes than clusters.
    k_means = KMeans(
        featuresCol="shares",
        predictionCol="cluster",
        k=num_clusters,
        seed=seed,
        maxIter=100,
        solver="row",
    )
    return k_means.fit(features).transform(features).drop("shares")
