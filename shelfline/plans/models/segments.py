"""Price and rating segments learned from the catalog, as an alternative to the fixed tiers and labels."""

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_min,
    asinh,
    avg,
    col,
    count,
    count_if,
    floor,
    get,
    hypot,
    lit,
    log,
    stddev_pop,
    struct,
)

from shelfline.functions.columns import is_finite
from shelfline.operators.snapshots import PRODUCT_KEY, current_products
from shelfline.sources.tables import read_flat_products
from shelfline.storage.scratch import materialize

# Grid resolution near the mean. Cells widen with distance from the mean,
# so the grid stays under a million cells regardless of the number of products.
GRID_CELLS_PER_STDDEV = 24

# Refinement stops when at most this fraction of the products would be reassigned to another segment.
CONVERGENCE_THRESHOLD = 0.01

Centroids = dict[int, tuple[float, float]]


@dataclass(frozen=True)
class _Scaler:
    mean: float
    deviation: float

    def standardize(self, value: Column | float) -> Column | float:
        return (value - self.mean) / (self.deviation or 1.0)


def product_segments(
    spark: SparkSession, data_dir: str, n_segments: int = 8
) -> DataFrame:
    """Cluster the current products by standardized log price and rating, using k-means.

    Most iterations run on a weighted grid of pre-aggregated products. Two or three passes over
    the full dataset then compute exact segment assignments and means.
    """
    price = col("price")
    rating = col("rating_rate")
    catalog = current_products(read_flat_products(spark, data_dir))
    valid_products = catalog.filter(is_finite(price) & (price > 0) & is_finite(rating))
    products = materialize(
        valid_products.select(
            *PRODUCT_KEY, log(price).alias("log_price"), rating.alias("rating")
        )
    )
    features = ("log_price", "rating")
    stats = products.agg(
        *[agg_fn(feature) for feature in features for agg_fn in (avg, stddev_pop)]
    ).first()
    x_scaler = _Scaler(stats[0] or 0.0, stats[1])
    y_scaler = _Scaler(stats[2] or 0.0, stats[3])
    points = products.withColumns(
        {
            "x": x_scaler.standardize(col("log_price")),
            "y": y_scaler.standardize(col("rating")),
        }
    )

    centroids = (
        {0: (0.0, 0.0)} if stats[0] is None else _fit_grid_centroids(points, n_segments)
    )
    means, _ = _compute_segment_means(points, centroids, centroids)
    while means:
        new_centroids = {
            segment: (x_scaler.standardize(mean[0]), y_scaler.standardize(mean[1]))
            for segment, mean in means.items()
        }
        new_means, reassigned_fraction = _compute_segment_means(
            points, new_centroids, centroids
        )
        if reassigned_fraction <= CONVERGENCE_THRESHOLD:
            break
        centroids, means = new_centroids, new_means

    def get_segment_mean(axis: int) -> Column:
        segment_means = [
            means[segment][axis] if segment in means else None
            for segment in range(n_segments)
        ]
        return get(lit(segment_means).cast("array<double>"), col("segment"))

    return points.withColumn("segment", _nearest_segment(centroids)).select(
        *PRODUCT_KEY,
        "segment",
        get_segment_mean(0).alias("centre_log_price"),
        get_segment_mean(1).alias("centre_rating")
    )


def _fit_grid_centroids(points: DataFrame, n_segments: int) -> Centroids:
    cell_key = [floor(asinh(axis) * GRID_CELLS_PER_STDDEV) for axis in ("x", "y")]
    cells = points.groupBy(*cell_key).agg(
        array(avg("x"), avg("y")).alias("point"), count(lit(1)).alias("weight")
    )
    grid = materialize(cells.select("point", "weight"))
    # The block solver fails when there are fewer distinct points than segments.
    k_means = KMeans(
        k=n_segments, weightCol="weight", maxIter=30, tol=0.01, seed=1, solver="row"
    )
    model = k_means.fit(
        grid.select(array_to_vector("point").alias("features"), "weight")
    )
    return dict(
        enumerate(sorted((float(x), float(y)) for x, y in model.clusterCenters()))
    )


def _compute_segment_means(
    points: DataFrame, centroids: Centroids, previous_centroids: Centroids
) -> tuple[Centroids, float]:
    """Return each segment's unscaled mean and the fraction of points reassigned since ``previous_centroids``."""
    segments = (
        points.groupBy(_nearest_segment(centroids).alias("segment"))
        .agg(
            avg("log_price"),
            avg("rating"),
            count(lit(1)),
            count_if(
                _nearest_segment(centroids) != _nearest_segment(previous_centroids)
            ),
        )
        .collect()
    )
    reassigned_fraction = sum(row[4] for row in segments) / max(
        1, sum(row[3] for row in segments)
    )
    return {row[0]: (row[1], row[2]) for row in segments}, reassigned_fraction


def _nearest_segment(centroids: Centroids) -> Column:
    distances = [
        struct(
            hypot(col("x") - x, col("y") - y).alias("distance"),
            lit(segment).alias("segment"),
        )
        for segment, (x, y) in centroids.items()
    ]
    return array_min(array(*distances))["segment"]
