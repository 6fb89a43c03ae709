"""K-means clustering of stop locations."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, count, expr

from tripledger.functions.geo import STOP, grid_square
from tripledger.sources.scratch import checkpoint

Position = tuple[float, float]

_GRID_CELLS_PER_DEGREE = 250


def fit_cluster_centres(
    stops: DataFrame, k: int, tolerance: float = 0.0015, seed: int = 1
) -> DataFrame:
    """Fit ``k`` centres to the stops' ``xcoord`` and ``ycoord``, or one per distinct position if there are fewer.

    Centres are numbered in coordinate order. Each is the nearest centre for ``num_stops`` stops (at least one)
    and lies within ``tolerance`` of their centroid. Most k-means iterations run on grid cells, whose count
    depends only on the area. Only the convergence check and any final refinements scan every stop.
    """
    centres = _initialise_centres(stops, k, tolerance / 2, seed)
    k = k if len(centres) == k else stops.select(*STOP).distinct().limit(k).count()
    while True:
        clusters = checkpoint(
            _aggregate_by_nearest_centre(stops, centres or [(0.0, 0.0)])
        )
        cluster_rows = clusters.collect()
        if len(cluster_rows) == k and all(
            math.dist((c.xcoord, c.ycoord), c.mean) <= tolerance for c in cluster_rows
        ):
            return clusters.drop("mean", "farthest")
        centres = [tuple(cluster.mean) for cluster in cluster_rows]
        if len(cluster_rows) < k:
            centres.append(max(cluster.farthest for cluster in cluster_rows)[1:])


def _initialise_centres(
    stops: DataFrame, k: int, tolerance: float, seed: int
) -> list[Position]:
    grid_cells = checkpoint(
        stops.groupBy(*grid_square(STOP, "square", _GRID_CELLS_PER_DEGREE)).agg(
            count("*").alias("weight"),
            array_to_vector(array(avg(STOP.x), avg(STOP.y))).alias("features"),
        )
    )
    sample_centroids = [
        tuple(map(float, row.features)) for row in grid_cells.take(k + 1)
    ]
    if len(sample_centroids) <= k or k == 1:
        positions = [tuple(row) for row in stops.select(*STOP).distinct().take(k + 1)]
        return positions if len(positions) <= k else sample_centroids[:k]
    model = KMeans(k=k, weightCol="weight", tol=tolerance, maxIter=100, seed=seed).fit(
        grid_cells
    )
    return [(float(x), float(y)) for x, y in model.clusterCenters()]


def _aggregate_by_nearest_centre(
    stops: DataFrame, centres: list[Position]
) -> DataFrame:
    """Assign stops to the nearest centre and return one row per non-empty cluster; ties go to the lower index.

    Means are computed from offsets to the centre, so stops located at the centre average to exactly the centre.
    """
    x_literals, y_literals = (
        [f"({value!r}D)" for value in axis]
        for axis in zip(*sorted(centres), strict=True)
    )
    sq_dist_exprs = (
        f"pow(xcoord - {x}, 2) + pow(ycoord - {y}, 2)"
        for x, y in zip(x_literals, y_literals, strict=True)
    )
    return (
        stops.selectExpr(
            "xcoord AS x",
            "ycoord AS y",
            f"array({', '.join(sq_dist_exprs)}) AS sq_dists",
        )
        .selectExpr(
            "x",
            "y",
            "array_min(sq_dists) AS sq_dist",
            "INT(array_position(sq_dists, sq_dist)) AS centre",
        )
        .selectExpr(
            "*",
            f"element_at(array({', '.join(x_literals)}), centre) AS xcoord",
            f"element_at(array({', '.join(y_literals)}), centre) AS ycoord",
        )
        .groupBy("centre", "xcoord", "ycoord")
        .agg(
            count("*").alias("num_stops"),
            F.sum("sq_dist").alias("sum_sq_dist"),
            expr("struct(xcoord + avg(x - xcoord), ycoord + avg(y - ycoord)) AS mean"),
            expr(
                "struct(max(sq_dist), max_by(x, sq_dist), max_by(y, sq_dist)) AS farthest"
            ),
        )
    )
