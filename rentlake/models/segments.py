"""Cluster offers into market segments by rent, area and bedroom count."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlake.operators.offers import summarize_offers
from rentlake.scratch import materialize

_MAX_ATTEMPTS = 5


def market_segments(
    listings: DataFrame, num_segments: int = 8, max_cost_ratio: float = 0.3
) -> DataFrame:
    """Return each offer's latest price, area and bedrooms, with its k-means cluster in `segment`.

    The features are log price, log area and bedrooms, each scaled to unit variance. Poor initialization can produce
    empty or loose clusters, so up to `_MAX_ATTEMPTS` seeds are tried until no cluster is empty and the ratio of
    within-cluster to total variance is at most `max_cost_ratio`.
    """
    valid_listings = listings.filter(
        (F.col("area") > 0) & F.col("bedrooms").isNotNull()
    )
    offers = materialize(
        summarize_offers(valid_listings).select(
            "offer_id", F.col("last_price").alias("price"), "area", "bedrooms"
        )
    )
    feature_cols = [F.log("price"), F.log("area"), F.col("bedrooms").cast("double")]
    count, *stats = offers.select(
        F.count("*"), *(F.array(F.avg(x), F.stddev_pop(x)) for x in feature_cols)
    ).first()
    total_sum_squares = count * sum(bool(stddev) for _, stddev in stats)
    if not total_sum_squares:
        return offers.withColumn("segment", F.lit(0))
    scaled_cols = [
        _standardize(x, *col_stats) for x, col_stats in zip(feature_cols, stats)
    ]
    features_df = offers.withColumn("features", array_to_vector(F.array(*scaled_cols)))

    models = {}
    for seed in range(_MAX_ATTEMPTS):
        model = KMeans(
            k=num_segments, seed=seed, maxIter=100, tol=0.03, predictionCol="segment"
        ).fit(features_df)
        num_empty = model.summary.clusterSizes.count(0)
        cost_ratio = model.summary.trainingCost / total_sum_squares
        models[num_empty, cost_ratio] = model
        if not num_empty and cost_ratio <= max_cost_ratio:
            break
    return models[min(models)].transform(features_df).drop("features")


def _standardize(column: Column, mean: float, stddev: float) -> Column:
    return (column - mean) / stddev if stddev else F.lit(0.0)
