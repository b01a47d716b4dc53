"""Buyer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    greatest,
    lit,
    log1p,
    stddev_pop,
)

from tillbook.operators.parents import build_buyer_profiles
from tillbook.plans.staging import stage_and_count


def segment_buyers(
    orders: DataFrame,
    customers: DataFrame,
    as_of: date,
    num_segments: int = 5,
    seed: int = 42,
) -> DataFrame:
    """Return each buyer's profile with a `segment`, numbered in descending order of spend.

    Order count and spend are log-transformed, and all three features are standardised.
    """
    buyers, buyer_count = stage_and_count(
        build_buyer_profiles(customers, orders, as_of)
    )
    if buyer_count < 2:
        return buyers.withColumn("segment", lit(1))
    spend = greatest(col("total_spent").cast("double"), lit(0.0))
    features = _standardise(
        buyers, [log1p(spend), log1p("total_orders"), col("days_since_last_order")]
    )
    feature_vectors = buyers.select(array_to_vector(array(*features)).alias("features"))
    model = KMeans(k=num_segments, seed=seed, maxIter=100, tol=0.005).fit(
        feature_vectors
    )
    centroids = sorted(
        (centroid.tolist() for centroid in model.clusterCenters()), reverse=True
    )

    distances = array(
        *(
            sum((value - mean) ** 2 for value, mean in zip(features, centroid))
            for centroid in centroids
        )
    )
    nearest_cluster = array_position("distances", array_min("distances")).cast("int")
    return (
        buyers.withColumn("distances", distances)
        .withColumn("segment", nearest_cluster)
        .drop("distances")
    )


def _standardise(df: DataFrame, features: list[Column]) -> list[Column]:
    """Scale each feature to zero mean and unit variance over `df`. Constant features become 0."""
    moments = df.agg(
        *(array(avg(feature), stddev_pop(feature)) for feature in features)
    ).first()
    return [
        (feature - mean) / stddev if stddev > 0 else lit(0.0)
        for feature, (mean, stddev) in zip(features, moments)
    ]
