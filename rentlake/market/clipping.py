"""Robust rent levels per neighborhood, computed by iterative sigma clipping."""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlake.operators.offers import dedupe_by_row_id, with_price_per_m2
from rentlake.operators.sizing import transform_by_group_size, max_group_size
from rentlake.scratch import materialize


def clipped_rent_levels(listings: DataFrame, deviations: float = 3.0) -> DataFrame:
    """Compute each neighborhood's geometric mean rent per square meter over the rows `kept` by sigma clipping.

    Each iteration removes rows whose log rent is more than `deviations` standard deviations from the mean of the
    remaining rows. `rounds` counts the iterations that removed at least one row.
    """
    if deviations < 1:
        raise ValueError(
            "Clipping at less than one standard deviation could remove every row."
        )
    valid_listings = with_price_per_m2(listings).dropna(subset="neighborhood")
    grouped = dedupe_by_row_id(valid_listings, "neighborhood", "price_m2").groupBy(
        "neighborhood", F.log("price_m2").alias("x")
    )
    levels = transform_by_group_size(
        grouped.agg(F.count("*").alias("rows")),
        ["neighborhood"],
        small=partial(_clip_locally, deviations=deviations),
        hot=partial(_clip_distributed, deviations=deviations),
        at_most=max_group_size(listings, ["neighborhood"]),
    )
    removed = F.col("total") - F.col("kept")
    return levels.select(
        "neighborhood",
        "kept",
        removed.alias("removed"),
        "rounds",
        F.exp("mean").alias("price_m2"),
    )


def _clip_locally(values: DataFrame, deviations: float) -> DataFrame:
    """Collect each small neighborhood's distinct values into one row and run vectorized clipping per Arrow batch."""

    def clip_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, counts = (
                field.to_numpy(zero_copy_only=False)
                for field in batch["values"].flatten().flatten()
            )
            group_ids = batch["values"].value_parent_indices().to_numpy()
            yield pa.record_batch(
                {
                    "neighborhood": batch["neighborhood"],
                    **_sigma_clip(group_ids, x, counts, deviations),
                }
            )

    collected = values.groupBy("neighborhood").agg(
        F.collect_list(F.struct("x", "rows")).alias("values")
    )
    return collected.mapInArrow(
        clip_batches,
        "neighborhood string, total bigint, kept bigint, rounds int, mean double",
    )


def _sigma_clip(
    group_ids: np.ndarray, x: np.ndarray, counts: np.ndarray, deviations: float
) -> dict[str, np.ndarray]:
    total = np.bincount(group_ids, counts).astype("int64")
    iterations = np.zeros(len(total), "int32")
    while True:
        n_kept = np.bincount(group_ids, counts).astype("int64")
        mean = np.bincount(group_ids, counts * x) / n_kept
        distance = np.abs(x - mean[group_ids])
        stddev = np.sqrt(
            np.bincount(group_ids, counts * distance**2) / np.maximum(n_kept - 1, 1)
        )
        is_outlier = (counts > 0) & (distance > deviations * stddev[group_ids])
        if not is_outlier.any():
            return {"total": total, "kept": n_kept, "rounds": iterations, "mean": mean}
        iterations[np.unique(group_ids[is_outlier])] += 1
        counts = np.where(is_outlier, 0, counts)


def _clip_distributed(values: DataFrame, deviations: float) -> DataFrame:
    """Clip large neighborhoods. Retained values form an interval, so each iteration narrows it with one aggregation."""
    values = materialize(values)
    x, counts, mean, n_kept = map(F.col, ["x", "rows", "mean", "kept"])
    unconverged = materialize(
        values.groupBy("neighborhood").agg(
            F.sum(counts).alias("total"),
            F.min(x).alias("low"),
            F.max(x).alias("high"),
            F.avg(x).alias("origin"),
        )
    )
    # Center the values near the mean before squaring to avoid losing precision.
    centered = x - F.col("origin")
    sum_of_squares = F.sum(counts * centered * centered) - F.sum(
        counts * centered
    ) ** 2 / F.sum(counts)
    margin = deviations * F.sqrt(
        F.greatest("squares", F.lit(0.0)) / F.greatest(n_kept - 1, F.lit(1))
    )
    has_outliers = (F.col("low") < F.col("high")) & (
        (F.col("low") < mean - margin) | (F.col("high") > mean + margin)
    )
    converged = []
    while True:
        remaining = values.join(unconverged, "neighborhood").filter(
            x.between(F.col("low"), F.col("high"))
        )
        stats = materialize(
            remaining.groupBy("neighborhood", "total").agg(
                F.sum(counts).alias("kept"),
                (F.sum(counts * x) / F.sum(counts)).alias("mean"),
                sum_of_squares.alias("squares"),
                F.min(x).alias("low"),
                F.max(x).alias("high"),
            )
        )
        iterations = F.lit(len(converged)).alias("rounds")
        converged.append(
            stats.filter(~has_outliers).select(
                "neighborhood", "total", n_kept, iterations, mean
            )
        )
        unconverged = stats.filter(has_outliers).select(
            "neighborhood",
            "total",
            F.greatest("low", mean - margin).alias("low"),
            F.least("high", mean + margin).alias("high"),
            mean.alias("origin"),
        )
        if unconverged.isEmpty():
            return reduce(DataFrame.unionByName, converged)
