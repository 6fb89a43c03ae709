"""Geospatial reports on stop locations and the truck movements between them.

A zone is a grid square of 0.01 degrees (about a kilometre), and a cell is a grid square of 0.001 degrees.
Stops and segments with a position at (0, 0) have no GPS fix and are excluded.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_distinct,
    count_if,
    desc,
    expr,
    lit,
    mode,
    rint,
    shiftright,
    struct,
)

from tripledger.functions.geo import CELLS_PER_DEGREE, STOP, grid_square, has_gps_fix
from tripledger.operators.centres import fit_cluster_centres
from tripledger.operators.graph import connected_components, page_rank, shortest_paths
from tripledger.operators.quantiles import exact_quantiles, staged_exact_quantiles
from tripledger.operators.segments import (
    DESTINATION,
    ORIGIN,
    build_measurable_segments,
    work_seconds,
)
from tripledger.operators.skew import GroupLookup
from tripledger.sources.scratch import checkpoint
from tripledger.sources.warehouse import read_legs, read_trips

_ZONE = ["zone_x", "zone_y"]
_ZONE_PAIR = ["from_x", "from_y", "to_x", "to_y"]


def stop_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's stop, load and distinct driver counts, exact median work time and peak hour of day."""
    jobs, legs = read_trips(spark, data_dir)
    stops = _stops_with_zones(legs)
    zone_metrics = exact_quantiles(
        stops.selectExpr(
            *_ZONE,
            "work_seconds",
            "type = 'LOAD' AS is_load",
            "hour(arrive_time) AS hour",
        ),
        _ZONE,
        "work_seconds",
        {"median_work_seconds": 0.5},
        also=[
            F.count("*").alias("num_stops"),
            count_if("is_load").alias("num_loads"),
            mode("hour", deterministic=True).alias("peak_hour"),
        ],
    )
    driver_counts = (
        stops.join(jobs, "job_id")
        .groupBy(*_ZONE)
        .agg(count_distinct("driver_id").alias("num_drivers"))
    )
    return (
        zone_metrics.join(driver_counts, _ZONE, "left")
        .fillna(0, ["num_drivers"])
        .select(
            *_ZONE,
            "num_stops",
            "num_loads",
            "num_drivers",
            "median_work_seconds",
            "peak_hour",
        )
    )


def approx_busiest_zones(
    spark: SparkSession, data_dir: str, min_share: float = 0.001
) -> DataFrame:
    """Return the zones that account for at least ``min_share`` of all stops.

    Despite the name, the counts are exact. Zone cardinality is bounded by geography, so each task's partial
    counts are barely larger than a frequent-items sketch, and they merge in parallel instead of in one task.
    """
    stops = _stops_with_zones(read_legs(spark, data_dir))
    zones = checkpoint(stops.groupBy(*_ZONE).agg(F.count("*").alias("num_stops")))
    total_stops = lit(zones.agg(F.sum("num_stops")).first()[0]).cast("long")
    return zones.withColumn("total_stops", total_stops).filter(
        col("num_stops") / total_stops >= min_share
    )


def long_stop_outliers(
    spark: SparkSession, data_dir: str, min_peers: int = 20, fence: float = 3.0
) -> DataFrame:
    """Find stops with an unusually long work time for their zone and stop type.

    The outlier threshold is ``Q3 + fence * IQR``. Groups with fewer than ``min_peers`` stops are skipped.
    """
    group_keys = [*_ZONE, "type"]
    # Round to whole microseconds so the threshold is exact and a stop equal to it is not flagged.
    stops = _stops_with_zones(read_legs(spark, data_dir)).withColumn(
        "micros", rint(col("work_seconds") * 1e6)
    )
    quartiles = exact_quantiles(
        stops.select(*group_keys, "micros"),
        group_keys,
        "micros",
        {"q1": 0.25, "q3": 0.75},
        [F.count("*").alias("num_peers")],
    )
    thresholds = quartiles.filter(col("num_peers") >= min_peers).select(
        *group_keys,
        "num_peers",
        (col("q3") + (col("q3") - col("q1")) * fence).alias("limit_micros"),
    )
    return (
        GroupLookup(thresholds, group_keys, "num_peers")
        .join(stops)
        .filter("micros > limit_micros")
        .selectExpr(
            "leg_id",
            "job_id",
            "work_seconds",
            "limit_micros / 1e6 AS limit_seconds",
            "num_peers",
        )
    )


def stop_site_clusters(
    spark: SparkSession, data_dir: str, min_stops: int = 3
) -> DataFrame:
    """Cluster adjacent dense cells into sites, so that GPS drift does not split a depot into several locations.

    Returns one row per cell with at least ``min_stops`` stops. Each site is identified by its minimum
    ``(cell_x, cell_y)``.
    """
    cell_keys = ["cell_x", "cell_y"]
    cells = checkpoint(
        read_legs(spark, data_dir)
        .filter(has_gps_fix(STOP))
        .groupBy(*grid_square(STOP, "cell", CELLS_PER_DEGREE))
        .agg(F.count("*").alias("num_stops"))
        .filter(col("num_stops") >= min_stops)
        .withColumn("node", _block_of_cell())
    )
    neighbour_offsets = ", ".join(
        f"struct({dx} AS dx, {dy} AS dy)" for dx in (-1, 0, 1) for dy in (-1, 0, 1)
    )
    edges = (
        cells.selectExpr("*", f"inline(array({neighbour_offsets}))")
        .selectExpr(
            "node AS source",
            "try_add(cell_x, dx) AS cell_x",
            "try_add(cell_y, dy) AS cell_y",
        )
        .withColumn("target", _block_of_cell())
        .filter("source != target")
        .join(cells, cell_keys, "left_semi")
    )
    labelled_cells = checkpoint(
        cells.join(connected_components(edges), "node", "left").selectExpr(
            *cell_keys, "num_stops", "coalesce(component, node) AS site"
        )
    )
    sites = labelled_cells.groupBy("site").agg(
        expr("min(struct(cell_x AS site_x, cell_y AS site_y)) AS smallest"),
        F.count("*").alias("site_cells"),
        F.sum("num_stops").alias("site_stops"),
    )
    enriched_cells = GroupLookup(sites, ["site"], "site_cells").join(labelled_cells)
    return enriched_cells.select(
        *cell_keys, "num_stops", "smallest.*", "site_cells", "site_stops"
    )


def depot_centres(
    spark: SparkSession, data_dir: str, count: int = 12, reach_degrees: float = 2.0
) -> DataFrame:
    """Suggest depot locations by clustering stop positions.

    Stops more than ``reach_degrees`` from the median position are dropped as missing or swapped coordinates.
    """
    legs = read_legs(spark, data_dir).select(*STOP)
    medians = exact_quantiles(
        legs.unpivot([], list(STOP), "axis", "degrees"),
        ["axis"],
        "degrees",
        {"median": 0.5},
    )
    for axis, median in medians.take(len(STOP)):
        legs = legs.filter(F.abs(col(axis) - median) <= reach_degrees)
    return fit_cluster_centres(legs, count)


def zone_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the segment count, exact median travel time and mean distance per origin-destination zone pair."""
    return staged_exact_quantiles(
        _read_segments_with_zones(spark, data_dir),
        _ZONE_PAIR,
        "travel_seconds",
        {"median_seconds": 0.5},
        also=[F.count("*").alias("num_segments"), avg("km").alias("mean_km")],
    ).select(*_ZONE_PAIR, "num_segments", "median_seconds", "mean_km")


def zone_rank(spark: SparkSession, data_dir: str, damping: float = 0.85) -> DataFrame:
    """Score zones by PageRank over the segments between them, to find the hubs of the network."""
    flows = (
        _read_segments_with_zones(spark, data_dir)
        .groupBy(*_ZONE_PAIR)
        .agg(F.count("*").alias("weight"))
    )
    return page_rank(_to_graph_links(flows), damping).selectExpr(
        "node.*", "weight_in AS moves_in", "weight_out AS moves_out", "score"
    )


def fastest_routes_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest travel time from the zone with the most departures to every reachable zone.

    Routes use only edges that trucks have driven, each weighted by its median travel time.
    """
    segments = _read_segments_with_zones(spark, data_dir).drop("km")
    count_agg = F.count("*").alias("drives")
    edges = _to_graph_links(
        staged_exact_quantiles(
            segments, _ZONE_PAIR, "travel_seconds", {"length": 0.5}, [count_agg]
        )
    )
    departures = edges.groupBy(col("source").alias("node")).agg(
        F.sum("drives").alias("drives")
    )
    hub = checkpoint(departures.orderBy(desc("drives"), "node").limit(1))
    return shortest_paths(edges, hub).selectExpr("node.*", "distance AS seconds")


def _stops_with_zones(legs: DataFrame) -> DataFrame:
    return legs.filter(has_gps_fix(STOP)).select(
        "*", *grid_square(STOP, "zone"), work_seconds().alias("work_seconds")
    )


def _read_segments_with_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    segments = build_measurable_segments(*read_trips(spark, data_dir))
    return segments.select(
        *grid_square(ORIGIN, "from"),
        *grid_square(DESTINATION, "to"),
        "travel_seconds",
        "km",
    )


def _to_graph_links(zone_pairs: DataFrame) -> DataFrame:
    return zone_pairs.selectExpr(
        "struct(from_x AS zone_x, from_y AS zone_y) AS source",
        "struct(to_x AS zone_x, to_y AS zone_y) AS target",
        f"* EXCEPT ({', '.join(_ZONE_PAIR)})",
    ).filter("source != target")


def _block_of_cell() -> Column:
    """Return the 2x2 block that contains the cell.

    All cells in a block are adjacent, so the cell graph needs only one node per block.
    """
    return struct(
        shiftright("cell_x", 1).alias("x"), shiftright("cell_y", 1).alias("y")
    )
