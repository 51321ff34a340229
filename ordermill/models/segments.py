"""Segment customers by order frequency, spend and return behaviour."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.money import is_finite, sum_cents
from ordermill.plans.shop import Shop
from ordermill.session import run_concurrently
from ordermill.sources.workspace import materialize

# Grid cell width in standard deviations. Customers in the same cell are merged before clustering.
CELL_WIDTH = 0.05
RESTARTS = 4


def segment_customers(shop: Shop, n_segments: int = 5, seed: int = 0) -> DataFrame:
    """Assign each customer to the nearest k-means centroid. Segment 0 has the lowest spend."""
    customer_stats = materialize(
        shop.with_returned(shop.published_orders.filter(is_finite("net_amount")))
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("order_count"),
            sum_cents("net_amount").alias("net_spend"),
            (F.count_if("returned") / F.count("*")).alias("return_share"),
        )
    )
    features = [F.log1p("net_spend"), F.log("order_count"), F.col("return_share")]
    scaled_features = _standardise(customer_stats, features)
    distances = F.array(
        *(
            sum(
                (feature - coord) ** 2
                for feature, coord in zip(scaled_features, centroid)
            )
            for centroid in sorted(
                _fit_centroids(customer_stats, scaled_features, n_segments, seed)
            )
        )
    ).cast("array<double>")
    nearest = F.array_position(distances, F.array_min(distances))
    return customer_stats.withColumn("segment", (nearest - 1).cast("int"))


def _standardise(df: DataFrame, features: list[Column]) -> list[Column]:
    """Scale each feature to zero mean and unit variance. Constant features become 0."""
    moments = df.agg(
        *(F.array(F.avg(feature), F.stddev_pop(feature)) for feature in features)
    ).first()
    return [
        (feature - mean) / stddev if stddev else F.lit(0.0)
        for feature, (mean, stddev) in zip(features, moments)
    ]


def _fit_centroids(
    df: DataFrame, features: list[Column], k: int, seed: int
) -> list[list[float]]:
    """Run k-means several times on a fine weighted grid and return the lowest-cost centroids.

    The input is scanned once. Iterations then run on the non-empty grid cells, whose count levels
    off as the number of customers grows.
    """
    cells = materialize(
        df.groupBy(
            F.array(*(F.floor(feature / CELL_WIDTH) for feature in features)).alias(
                "cell"
            )
        )
        .agg(
            F.array(*map(F.avg, features)).alias("centre"), F.count("*").alias("weight")
        )
        .orderBy("cell")
    )
    first_cells = cells.take(k + 1)
    if len(first_cells) <= k:
        return [cell.centre for cell in first_cells]

    examples = cells.select(
        array_to_vector(F.col("centre")).alias("features"), "weight"
    )
    fit_jobs = [
        partial(
            KMeans(k=k, weightCol="weight", maxIter=100, seed=seed + restart).fit,
            examples,
        )
        for restart in range(RESTARTS)
    ]
    best_model = min(
        run_concurrently(df.sparkSession, fit_jobs),
        key=lambda model: model.summary.trainingCost,
    )
    return [centroid.tolist() for centroid in best_model.clusterCenters()]
