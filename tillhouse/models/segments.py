"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import total
from tillhouse.sources.workspace import materialize_with_metrics

_FEATURE_COLUMNS = ("sale_count", "total_sales", "idle_days")
_FIT_ATTEMPTS = 8


def segment_customers(
    sales: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return ``sale_count``, ``total_sales``, ``idle_days`` and a k-means ``segment`` per customer.

    The three features are log-transformed and standardized. Customers with identical features
    share a segment, and no segment is empty if there are enough distinct feature vectors.
    """
    totals, metrics = materialize_with_metrics(
        sales.groupBy("customer_id").agg(
            F.count("*").alias("sale_count"),
            total("sales").alias("total_sales"),
            F.max("load_date").alias("last_load"),
        ),
        day=F.max(F.unix_date("last_load")),
    )
    idle_days = F.lit(metrics["day"]).cast("int") - F.unix_date("last_load")
    customers = totals.filter(F.col("customer_id").isNotNull()).select(
        "customer_id", "sale_count", "total_sales", idle_days.alias("idle_days")
    )
    points = customers.withColumn("point", _standardize_features(customers))

    distinct_points = sorted(
        point for (point,) in points.select("point").distinct().take(num_segments + 1)
    )
    if len(distinct_points) <= num_segments:
        centroids = F.lit(distinct_points).cast("array<array<double>>")
        segmented = points.withColumn(
            "segment", F.array_position(centroids, F.col("point")) - 1
        )
    else:
        segmented = _cluster(
            points.withColumn("point", array_to_vector("point")), num_segments, seed
        )
    return segmented.select(*customers.columns, F.col("segment").cast("int"))


def _standardize_features(customers: DataFrame) -> Column:
    log_features = [
        F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0)))
        for name in _FEATURE_COLUMNS
    ]
    stats = customers.agg(
        *(
            F.struct(F.avg(col), F.stddev_pop(col), F.min(col) < F.max(col))
            for col in log_features
        )
    ).first()
    return F.array(
        *(
            (col - mean) / stddev if has_variance else F.lit(0.0)
            for col, (mean, stddev, has_variance) in zip(
                log_features, stats, strict=True
            )
        )
    )


def _cluster(points: DataFrame, num_segments: int, seed: int) -> DataFrame:
    """Run k-means, retrying with a new seed and more initialization steps if a cluster is empty."""
    for attempt in range(_FIT_ATTEMPTS):
        model = KMeans(
            featuresCol="point",
            predictionCol="segment",
            k=num_segments,
            seed=seed + attempt,
            initSteps=2 + 2 * attempt,
            tol=0.005,
            maxIter=100,
        ).fit(points)
        if all(model.summary.clusterSizes):
            return model.transform(points)
    raise RuntimeError(
        f"k-means did not fill {num_segments} segments in {_FIT_ATTEMPTS} attempts"
    )
