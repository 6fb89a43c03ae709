"""Graph algorithms for truck route networks, implemented as iterative joins and aggregations.

Links (edges) are rows with ``source`` and ``target``. Every loop runs to convergence and checkpoints
periodically to truncate the lineage, so a lost executor costs a few iterations at most.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, min_by, when, xxhash64

from tripledger.operators.skew import broadcast_if_few
from tripledger.sources.scratch import checkpoint, materialize, temp_dir

_STEPS_PER_CHECKPOINT = 4
_LINKS_PER_PARTITION = 100_000

# Extrapolation usually converges within five checkpoints, but only plain power iteration is guaranteed to.
_MAX_EXTRAPOLATIONS = 12

_RANKS = [f"rank_{step + 1}" for step in range(_STEPS_PER_CHECKPOINT)]
_CHANGES = [f"(rank_{step + 1} - rank_{step})" for step in range(_STEPS_PER_CHECKPOINT)]


def connected_components(links: DataFrame) -> DataFrame:
    """Label each linked ``node`` with a ``component`` ID, which is one of the nodes in that component.

    Links must be listed in both directions. Uses randomised contraction (Bögeholz, Brand and Todor,
    2020): each iteration relabels every node as its neighbour with the lowest hash, shrinking the graph
    by a constant factor. The iteration count is logarithmic in component size, regardless of diameter.
    """
    source, target = col("source"), col("target")
    label_mappings = []
    # A checkpoint inherits its plan's size estimate, and joins multiply estimates. The number of digits would triple
    # every iteration until it exhausts the heap. A materialized table is estimated from its file sizes instead.
    with temp_dir(links.sparkSession) as staging_dir:
        links = materialize(links.select(source, target), staging_dir)
        while not links.isEmpty():
            # Use a string seed: a numeric literal is inlined by codegen, forcing a recompile every iteration.
            seed = lit(str(len(label_mappings)))
            candidate = when(
                xxhash64(seed, target) < xxhash64(seed, source), target
            ).otherwise(source)
            labels = links.groupBy(source.alias("node")).agg(
                min_by(candidate, xxhash64(seed, candidate)).alias("name")
            )
            label_mappings.append(materialize(labels, staging_dir))
            relabelled = _relabel_nodes(
                _relabel_nodes(links, "source", label_mappings[-1]),
                "target",
                label_mappings[-1],
            )
            links = materialize(
                relabelled.filter(source != target).distinct(), staging_dir
            )

        # Compose the mappings from the smallest graph back to the largest, so every join has few rows per key.
        final_labels = (
            label_mappings.pop() if label_mappings else links.toDF("node", "name")
        )
        for step, labels in enumerate(reversed(label_mappings), 1):
            final_labels = _relabel_nodes(labels, "name", final_labels)
            if step % _STEPS_PER_CHECKPOINT == 0:
                final_labels = materialize(final_labels, staging_dir)
        return checkpoint(final_labels.withColumnRenamed("name", "component"))


def shortest_paths(links: DataFrame, origins: DataFrame) -> DataFrame:
    """Return the shortest ``distance`` to each ``node`` reachable from ``origins``.

    Links must have a positive ``length`` and are read several times. Each iteration relaxes only the
    outgoing links of nodes whose distance improved in the previous iteration.
    """
    endpoints = links.selectExpr("explode(array(source, target)) AS node")
    nodes = checkpoint(endpoints.union(origins.select("node")).distinct())
    num_nodes = nodes.count()
    distances = origins.selectExpr("node", "0D AS distance", "true AS improved")
    with _cache_links_by_target(
        links.select("source", "target", "length"), nodes, links.count()
    ) as cached_links:
        while True:
            for _ in range(_STEPS_PER_CHECKPOINT):
                distances = (
                    _join_source_values(cached_links, distances, num_nodes)
                    .filter("improved OR length = 0")
                    .groupBy(col("target").alias("node"))
                    .agg(
                        expr("min(distance + length) AS distance"),
                        expr("min(IF(length = 0, distance, NULL)) AS before"),
                    )
                    .selectExpr(
                        "node",
                        "distance",
                        "before IS NULL OR distance < before AS improved",
                    )
                )
            distances = checkpoint(distances)
            if distances.filter("improved").isEmpty():
                return distances.drop("improved")


def page_rank(
    links: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute weighted PageRank, returning ``node``, ``weight_in``, ``weight_out`` and ``score``.

    Links must have a positive ``weight``. The ranks solve ``rank = 1 + damping * received``. Scores are
    ranks normalised to sum to 1, which is equivalent to redistributing dangling nodes' scores across all
    nodes. Ranks that solve the equations with constants between a and b in place of the 1 lie between a and
    b times the true ranks, so iteration stops only when every score is provably within the relative ``tolerance``.
    """
    if not 0 <= damping < 1:
        raise ValueError("The damping must be at least 0 and less than 1.")
    links = checkpoint(links.select("source", "target", "weight"))
    nodes = checkpoint(
        links.selectExpr(
            "stack(2, source, 0 * weight, weight, target, weight, 0 * weight) AS (node, received, sent)"
        )
        .groupBy("node")
        .agg(F.sum("received").alias("weight_in"), F.sum("sent").alias("weight_out"))
    )
    num_nodes, total_weight = nodes.agg(F.count("*"), F.sum("weight_in")).first()
    if not num_nodes:
        return nodes.withColumn("score", lit(0.0))

    transitions = _join_source_values(links, nodes, num_nodes).selectExpr(
        "source", "target", "weight / weight_out AS share"
    )
    initial_rank = 1 + col("weight_in") * (
        num_nodes * damping / (1 - damping) / total_weight
    )
    ranks = nodes.select("node", initial_rank.alias("rank"))
    last_step_weights = [0.0] * (_STEPS_PER_CHECKPOINT - 1) + [1.0]
    with _cache_links_by_target(transitions, nodes, links.count()) as cached_links:
        for iteration in count():
            state = _run_power_iterations(ranks, cached_links, damping, num_nodes)
            ranks = _extrapolate_ranks(
                state,
                (
                    _extrapolation_weights(state)
                    if iteration < _MAX_EXTRAPOLATIONS
                    else last_step_weights
                ),
            )
            low, high, total_rank = ranks.selectExpr(
                "min(1 - residual)", "max(1 - residual)", "sum(rank)"
            ).first()
            if max(high, 1) <= min(low, 1) * (1 + tolerance):
                break
    return nodes.join(
        ranks.select("node", (col("rank") / total_rank).alias("score")), "node"
    )


@contextmanager
def _cache_links_by_target(
    links: DataFrame, nodes: DataFrame, num_links: int
) -> Iterator[DataFrame]:
    """Cache links partitioned by target, so aggregating by target needs no further shuffle.

    Adds a zero-valued self-loop to each node to carry its state into the next iteration.
    """
    self_loops = nodes.selectExpr("node AS source", "node AS target", "0D")
    cached_links = (
        links.union(self_loops)
        .repartition(num_links // _LINKS_PER_PARTITION + 2, "target")
        .persist()
    )
    try:
        # Spark only uses a cache's partitioning once the cache is materialized.
        cached_links.write.format("noop").mode("overwrite").save()
        yield cached_links
    finally:
        cached_links.unpersist()


def _join_source_values(
    links: DataFrame, values: DataFrame, num_nodes: int
) -> DataFrame:
    """Join each link to the values of its source ``node``."""
    return links.join(
        broadcast_if_few(values.withColumnRenamed("node", "source"), num_nodes),
        "source",
    )


def _relabel_nodes(df: DataFrame, column: str, names: DataFrame) -> DataFrame:
    """Map ``column`` from ``node`` to ``name`` using the ``names`` lookup, keeping unmatched values."""
    lookup = names.select(col("node").alias(column), col("name").alias("_renamed"))
    return (
        df.join(lookup, column, "left")
        .withColumn(column, coalesce("_renamed", column))
        .select(df.columns)
    )


def _run_power_iterations(
    ranks: DataFrame, transitions: DataFrame, damping: float, num_nodes: int
) -> DataFrame:
    """Run several power iterations and checkpoint; ``rank_k`` is a node's rank after k iterations."""
    state = ranks.select("node", col("rank").alias("rank_0"))
    for step in range(_STEPS_PER_CHECKPOINT):
        previous_ranks = [
            expr(f"max(IF(share = 0, rank_{k}, NULL)) AS rank_{k}")
            for k in range(step + 1)
        ]
        state = (
            _join_source_values(transitions, state, num_nodes)
            .groupBy(col("target").alias("node"))
            .agg(
                *previous_ranks,
                (expr(f"sum(share * rank_{step})") * damping + 1).alias(
                    f"rank_{step + 1}"
                ),
            )
        )
    return checkpoint(state)


def _extrapolation_weights(state: DataFrame) -> list[float]:
    """Compute the per-iteration weights that minimise the combined residual (reduced rank extrapolation).

    This more than halves the number of passes over the links. Only a 4x4 matrix is collected to the driver.
    """
    dot_products = state.selectExpr(
        *(f"sum({a} * {b})" for a in _CHANGES for b in _CHANGES)
    ).first()
    gram_matrix = np.reshape(dot_products, (len(_CHANGES), -1))
    ridge = np.eye(len(_CHANGES)) * (1e-12 * np.trace(gram_matrix) or 1.0)
    weights = np.linalg.solve(gram_matrix + ridge, np.ones(len(_CHANGES)))
    return (weights / weights.sum()).tolist()


def _extrapolate_ranks(state: DataFrame, weights: list[float]) -> DataFrame:
    """Return the weighted mean of the per-iteration ranks as ``rank`` and of their deltas as ``residual``."""

    def weighted_sum_sql(terms: list[str]) -> str:
        return " + ".join(
            f"{term} * {weight!r}D" for term, weight in zip(terms, weights, strict=True)
        )

    return state.selectExpr(
        "node",
        f"{weighted_sum_sql(_RANKS)} AS rank",
        f"{weighted_sum_sql(_CHANGES)} AS residual",
    )
