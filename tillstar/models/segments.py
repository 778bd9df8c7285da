"""Customer segmentation: k-means on standardized log recency, frequency and monetary value."""

import json
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.sources import files

RFM_FEATURES = ("recency_days", "purchase_days", "net")


def train(rfm: DataFrame, path: str, num_segments: int = 5, seed: int = 1) -> None:
    """Cluster ``compute_rfm_metrics`` rows and save centroids and scaling to a new JSON file."""
    log_features = [F.log1p(feature) for feature in RFM_FEATURES]
    stddev_aggs = [
        F.when(F.min(value) < F.max(value), F.stddev_pop(value))
        for value in log_features
    ]
    num_customers, means, stddevs = rfm.agg(
        F.count("*"), F.array(*map(F.avg, log_features)), F.array(*stddev_aggs)
    ).first()
    centroids = []
    if num_customers:
        vectors = rfm.select(
            array_to_vector(F.array(*_standardize_features(means, stddevs))).alias(
                "features"
            )
        )
        model = KMeans(k=num_segments, seed=seed, maxIter=100, tol=2e-3).fit(vectors)
        centroids = sorted(centroid.tolist() for centroid in model.clusterCenters())
    model_params = {
        "habits": RFM_FEATURES,
        "means": means,
        "spreads": stddevs,
        "centres": centroids,
    }
    files.write_small_file(rfm.sparkSession, path, json.dumps(model_params).encode())


def assign(rfm: DataFrame, path: str) -> DataFrame:
    """Add the ``segment`` of the nearest saved centroid. Segment 0 has the most recent buyers."""
    model = json.loads(files.read_small_file(rfm.sparkSession, path))
    features = _standardize_features(model["means"], model["spreads"])
    distances = F.array(
        *(
            sum((x - c) ** 2 for x, c in zip(features, centroid))
            for centroid in model["centres"]
        )
    ).cast("array<double>")
    nearest = F.array_position(distances, F.array_min(distances)) - 1
    return rfm.withColumn("segment", nearest.cast("int"))


def _standardize_features(
    means: Sequence[float | None], stddevs: Sequence[float | None]
) -> list[Column]:
    return [
        (F.log1p(feature) - mean) / stddev if stddev else F.lit(0.0)
        for feature, mean, stddev in zip(RFM_FEATURES, means, stddevs)
    ]
