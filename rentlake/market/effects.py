"""Estimate each website's price effect while controlling for the neighborhoods it covers.

The model is a ridge regression of log rent per square meter on website and neighborhood effects. Given the
website effects, each neighborhood effect has a closed form. Substituting it leaves one equation per website.
Spark aggregates the coefficients over all neighborhoods, and only this small system is solved on the driver.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentlake.operators.offers import dedupe_by_row_id, with_price_per_m2
from rentlake.operators.sizing import collect_bounded
from rentlake.scratch import materialize

MAX_WEBSITES = 100_000
_RELATIVE_TOLERANCE = 1e-12
_MAX_ITERATIONS = 1_000


def fit_site_and_neighborhood_effects(
    listings: DataFrame, penalty: float = 1.0, direct_up_to: int = 200
) -> DataFrame:
    """Fit the multiplicative `factor` on rent per square meter for each website and neighborhood (`kind`, `name`).

    `penalty` is the L2 regularization strength. For up to `direct_up_to` websites, the system is built in one pass
    and solved directly. Larger systems use the conjugate gradient method, with one pass per iteration.
    """
    cells = materialize(_aggregate_cells(listings, penalty))
    row_count, total, share = map(F.col, ["rows", "total", "share"])
    site_stats = cells.groupBy("website").agg(
        F.sum(row_count).alias("rows"),
        F.sum(total).alias("total"),
        F.sum(row_count - share * F.col("place_rows")).alias("own_rows"),
        F.sum(total - share * F.col("place_total")).alias("own_total"),
    )
    sites = collect_bounded(site_stats, MAX_WEBSITES)
    site_names = [site.website for site in sites]
    mean = sum(site.total for site in sites) / max(1, sum(site.rows for site in sites))
    diagonal = np.array([site.rows + penalty for site in sites])
    rhs = np.array([site.own_total - mean * site.own_rows for site in sites])
    if len(sites) <= direct_up_to:
        effects = np.linalg.solve(
            np.diag(diagonal) - _overlap_matrix(cells, site_names), rhs
        )
    else:
        effects = _solve_conjugate_gradient(
            lambda x: diagonal * x - _overlap_matvec(cells, site_names, x),
            diagonal,
            rhs,
        )

    with_effects = cells.join(
        _build_site_effects_df(cells.sparkSession, site_names, effects), "website"
    )
    neighborhood_effect = F.sum(total - row_count * (mean + F.col("effect"))) / (
        F.sum(row_count) + penalty
    )
    websites, neighborhoods = (
        with_effects.groupBy(F.lit(kind).alias("kind"), F.col(kind).alias("name")).agg(
            F.sum(row_count).alias("listings"), F.exp(effect).alias("factor")
        )
        for kind, effect in (
            ("website", F.max("effect")),
            ("neighborhood", neighborhood_effect),
        )
    )
    return websites.unionByName(neighborhoods)


def _aggregate_cells(listings: DataFrame, penalty: float) -> DataFrame:
    """Aggregate `rows`, `total` log rent and the regularized neighborhood `share` per website and neighborhood."""
    valid_listings = with_price_per_m2(listings).dropna(subset="neighborhood")
    cells = (
        dedupe_by_row_id(valid_listings, "website", "neighborhood", "price_m2")
        .groupBy("website", "neighborhood")
        .agg(F.count("*").alias("rows"), F.sum(F.log("price_m2")).alias("total"))
    )
    window = Window.partitionBy("neighborhood")
    with_totals = cells.withColumns(
        {
            "place_rows": F.sum("rows").over(window),
            "place_total": F.sum("total").over(window),
        }
    )
    return with_totals.withColumn(
        "share", F.col("rows") / (F.col("place_rows") + penalty)
    )


def _overlap_matrix(cells: DataFrame, site_names: Sequence[str]) -> np.ndarray:
    """Build the matrix that couples website effects through their shared neighborhoods."""
    other_cells = cells.select(
        "neighborhood",
        F.col("website").alias("other"),
        F.col("rows").alias("other_rows"),
    )
    entries = (
        cells.join(other_cells, "neighborhood")
        .groupBy("website", "other")
        .agg(F.expr("sum(share * other_rows)"))
    )
    index = {name: position for position, name in enumerate(site_names)}
    matrix = np.zeros((len(site_names), len(site_names)))
    for website, other, overlap in collect_bounded(entries, matrix.size):
        matrix[index[website], index[other]] = overlap
    return matrix


def _overlap_matvec(
    cells: DataFrame, site_names: Sequence[str], effects: np.ndarray
) -> np.ndarray:
    """Multiply `_overlap_matrix` by `effects` without materializing the matrix."""
    weighted_sum = F.sum(F.col("rows") * F.col("effect")).over(
        Window.partitionBy("neighborhood")
    )
    with_sums = cells.join(
        _build_site_effects_df(cells.sparkSession, site_names, effects), "website"
    ).withColumn("pull", weighted_sum)
    products = dict(
        collect_bounded(
            with_sums.groupBy("website").agg(F.expr("sum(share * pull)")),
            len(site_names),
        )
    )
    return np.array([products[name] for name in site_names])


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], diagonal: np.ndarray, rhs: np.ndarray
) -> np.ndarray:
    """Solve a linear system by the conjugate gradient method, using `diagonal` as the preconditioner.

    In exact arithmetic this converges within one iteration per unknown, so needing far more means it has stalled.
    """
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs / diagonal
    for _ in range(min(10 * len(rhs) + 1, _MAX_ITERATIONS)):
        if np.linalg.norm(residual) <= _RELATIVE_TOLERANCE * np.linalg.norm(rhs):
            return solution
        rho = residual @ (residual / diagonal)
        product = matvec(direction)
        step_size = rho / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = (
            residual / diagonal + residual @ (residual / diagonal) / rho * direction
        )
    raise ArithmeticError(
        "The website effects do not converge. A larger penalty makes them easier to solve."
    )


def _build_site_effects_df(
    spark: SparkSession, site_names: Sequence[str], effects: np.ndarray
) -> DataFrame:
    """Build a lookup table of website effects. It has at most `MAX_WEBSITES` rows, so it is safe to broadcast."""
    return F.broadcast(
        spark.createDataFrame(
            pa.table({"website": pa.array(site_names, pa.string()), "effect": effects})
        )
    )
