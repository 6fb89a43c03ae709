"""Candidate generation for the chosen-path similarity join (Christiani, Pagh and Sivertsen, 2018).

Each run starts with all sets in one bucket and recursively splits it on sampled tokens. The sampled token
depends on the path so far. Two sets with similarity s still share a bucket after d tokens with probability
s^d. Small buckets are compared by brute force on their sketches. Large buckets are split further unless they
are dense, meaning their sets are too similar to separate, in which case every pair is a candidate.

Buckets are split with shuffles until they fit in a single task, which continues the recursion locally.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations, count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    lit,
    min_by,
    pmod,
    sequence,
    size,
    struct,
    substring,
    xxhash64,
)

from tripledger.llm import arrays
from tripledger.llm.components import LABELS, label_local_components
from tripledger.llm.shingles import SKETCH_TOKENS, TOKEN_BYTES, sketch_matrix
from tripledger.llm.tables import aggregate_by_key, stage_to_storage

MAX_SETS_PER_TASK = 5000

_TOKENS_PER_SPLIT = 2
_DENSITY_SAMPLES = 5

# The first batch has enough runs for sets that need this many splits in every run.
_SPLITS_PLANNED = 2

# Later batches of runs are capped at this many bucket members, or the size of the first batch if that is larger.
_MEMBERS_AT_ONCE = 1_000_000

# Fraction of the false-negative budget allocated to comparing sketches instead of full sets.
_SKETCH_SHARE = 0.1

# Each task repeats its local splits until it finds a similar pair in its bucket with this probability.
_TASK_RECALL = 0.9


class ChosenPathSearch:
    """Links sets whose similarity may reach ``threshold``, with a false-negative rate of 1 - ``recall``."""

    def __init__(self, threshold: float, recall: float, max_bucket: int, folder: str):
        self._survival = min(threshold, 0.999) ** _TOKENS_PER_SPLIT
        self._folder = folder
        self._min_agreement = _binomial_quantile(
            SKETCH_TOKENS, threshold, (1 - recall) * _SKETCH_SHARE
        )
        self._in_task = _LocalSearch(self._survival, self._min_agreement, max_bucket)
        self._allowed_log_miss = math.log((1 - recall) * (1 - _SKETCH_SHARE))
        self._runs_at_once = self._runs_needed(_SPLITS_PLANNED)

    def candidates(self, sketches: DataFrame) -> DataFrame:
        """Return labels for ``merge_labels`` from ``node`` and ``sketch`` rows. The input is scanned several times.

        A pair that shares only a common passage is not compared until that passage's bucket becomes small, and a
        set that leaves the bucket early misses those comparisons. Every set that was ever in a large, sparse bucket
        is therefore rerun until the run count covers the maximum split depth of any run. Other sets miss a match
        only if every initial run separated the pair at the first split or within a task.
        """
        sketches = sketches.select("node", "sketch")
        completed_runs = self._runs_at_once
        labels, rerun_nodes, max_depth = self._run(sketches, range(completed_runs))
        if completed_runs >= self._runs_needed(max_depth):
            return labels
        label_dfs = [stage_to_storage(labels, self._folder)]
        rerun_nodes = stage_to_storage(
            sketches.join(rerun_nodes, "node", "left_semi"), self._folder
        )
        runs_per_batch = (
            max(completed_runs * sketches.count(), _MEMBERS_AT_ONCE)
            // rerun_nodes.count()
        )
        while runs := range(
            completed_runs,
            min(self._runs_needed(max_depth), completed_runs + runs_per_batch),
        ):
            labels, _, depth = self._run(rerun_nodes, runs)
            label_dfs.append(stage_to_storage(labels, self._folder))
            completed_runs = runs.stop
            max_depth = max(max_depth, depth)
        return _union_by_name(label_dfs)

    def _run(
        self, sketches: DataFrame, runs: range
    ) -> tuple[DataFrame, DataFrame, int]:
        """Execute a batch of runs. Return the labels, the nodes that needed multiple splits, and the maximum depth."""
        run_ids = explode(sequence(lit(runs[0]), lit(runs[-1])))
        members = sketches.withColumn("run", run_ids).withColumn(
            "bucket", xxhash64("run")
        )
        small_dfs = []
        dense_dfs = []
        rerun_nodes = sketches.limit(0)
        fits_task = col("count") <= MAX_SETS_PER_TASK
        for depth in count(1):
            members = _split_buckets(members)
            sizes = stage_to_storage(
                members.groupBy("bucket").count().filter("count > 1"), self._folder
            )
            small_dfs.append(members.join(sizes.filter(fits_task), "bucket"))
            if sizes.filter(~fits_task).isEmpty():
                break
            oversized = members.join(sizes.filter(~fits_task), "bucket").join(
                sketches, "node"
            )
            oversized = stage_to_storage(
                self._with_density(oversized).drop("sketch"), self._folder
            )
            dense_dfs.append(
                oversized.filter("is_dense").selectExpr(
                    "node", "label", "count - 1 AS links"
                )
            )
            sparse_members = oversized.filter("NOT is_dense")
            if sparse_members.isEmpty():
                break
            if depth == 1:
                rerun_nodes = sparse_members
            members = sparse_members.join(sketches, "node")

        local_search = self._in_task
        buckets = _union_by_name(small_dfs).join(sketches, "node").groupBy("bucket")
        buckets = buckets.agg(collect_list(struct("node", "sketch")).alias("members"))
        local_labels = buckets.mapInArrow(
            lambda batches: map(local_search.label, batches), LABELS
        )
        return (
            _union_by_name([local_labels, *dense_dfs]),
            rerun_nodes.select("node"),
            depth,
        )

    def _with_density(self, members: DataFrame) -> DataFrame:
        """Add each bucket's ``label`` and ``is_dense``, which is true if sampled pairs are candidates on average."""
        sample_cols = [f"sample_{i}" for i in range(_DENSITY_SAMPLES)]
        agreement = sum(
            _count_matching_tokens(left, right) for left, right in pairwise(sample_cols)
        ) / (len(sample_cols) - 1)
        buckets = aggregate_by_key(
            members,
            "bucket",
            F.min("node").alias("label"),
            *(
                min_by("sketch", xxhash64(lit(name), "bucket", "sketch")).alias(name)
                for name in sample_cols
            ),
        )
        buckets = buckets.select(
            "bucket", "label", (agreement >= self._min_agreement).alias("is_dense")
        )
        return members.join(buckets, "bucket")

    def _runs_needed(self, depth: int) -> int:
        """Return the run count that meets the target recall for a pair at the threshold after ``depth`` shuffle splits."""
        return math.ceil(
            self._allowed_log_miss / math.log1p(-_TASK_RECALL * self._survival**depth)
        )


@dataclass(frozen=True)
class _LocalSearch:
    """Task-local recursive search. A pair at the threshold survives one split with probability ``survival``."""

    survival: float
    min_agreement: int
    max_bucket: int

    def label(self, buckets: pa.RecordBatch) -> pa.RecordBatch:
        """Assign component labels to members that have at least one candidate in their bucket."""
        offsets, members = arrays.unpack_list_array(buckets["members"])
        nodes = members.field("node").to_numpy()
        sketches = sketch_matrix(members.field("sketch"))
        link_counts = np.zeros(len(nodes), np.int64)
        edges = [(np.zeros(0, np.int64),) * 2]
        for bucket, (start, end) in zip(
            buckets["bucket"].to_pylist(), pairwise(offsets.tolist()), strict=True
        ):
            for leaf in self._leaves(np.arange(start, end), sketches, bucket):
                degrees, roots = self._compare(leaf, sketches)
                link_counts[leaf] = np.maximum(link_counts[leaf], degrees)
                edges.append((leaf, roots))
        labels = label_local_components(
            nodes, *map(np.concatenate, zip(*edges, strict=True))
        )
        return pa.record_batch(
            {"node": nodes, "label": labels, "links": link_counts}
        ).filter(pa.array(link_counts > 0))

    def _leaves(
        self, rows: np.ndarray, sketches: np.ndarray, bucket: int
    ) -> Iterator[np.ndarray]:
        """Yield small or dense sub-buckets, repeating for as many runs as the maximum split depth requires.

        If that needs more runs than an all-pairs comparison needs tiles, fall back to the tiles, which are exhaustive.
        """
        if len(rows) <= self.max_bucket:
            yield rows
            return
        rows = rows[np.lexsort(sketches[rows].T)]
        rng = np.random.default_rng(bucket % 2**64)
        num_blocks = math.ceil(len(rows) / (self.max_bucket // 2))
        completed_runs, required_runs = 0, 1
        while completed_runs < required_runs:
            if required_runs > math.comb(num_blocks, 2):
                yield from map(
                    np.concatenate, combinations(np.array_split(rows, num_blocks), 2)
                )
                return
            stack = [(rows, 0)]
            while stack:
                sub_bucket, depth = stack.pop()
                if len(sub_bucket) <= self.max_bucket or self._is_dense(
                    sketches[rng.permutation(sub_bucket)]
                ):
                    yield sub_bucket
                    continue
                required_runs = max(
                    required_runs,
                    math.log1p(-_TASK_RECALL)
                    / math.log1p(-(self.survival ** (depth + 1))),
                )
                tokens = sketches[
                    np.ix_(
                        sub_bucket, rng.integers(SKETCH_TOKENS, size=_TOKENS_PER_SPLIT)
                    )
                ]
                _, child_ids, sizes = np.unique(
                    tokens, axis=0, return_inverse=True, return_counts=True
                )
                stack += [
                    (sub_bucket[child_ids == child_id], depth + 1)
                    for child_id in np.flatnonzero(sizes > 1)
                ]
            completed_runs += 1

    def _is_dense(self, permuted_sketches: np.ndarray) -> bool:
        return (permuted_sketches[1:] == permuted_sketches[:-1]).sum(
            axis=1
        ).mean() >= self.min_agreement

    def _compare(
        self, leaf: np.ndarray, sketches: np.ndarray
    ) -> tuple[np.ndarray | int, np.ndarray]:
        """Return each leaf row's candidate count and the smallest row index in its connected component."""
        if len(leaf) <= self.max_bucket:
            adjacency = (sketches[leaf, None] == sketches[leaf]).sum(
                axis=2, dtype=np.uint8
            ) >= self.min_agreement
            degrees = adjacency.sum(axis=1) - 1
            if not adjacency.all():
                return degrees, (
                    label_local_components(leaf, *adjacency.nonzero())
                    if degrees.any()
                    else leaf
                )
        return len(leaf) - 1, np.full(len(leaf), leaf.min())


def _split_buckets(members: DataFrame) -> DataFrame:
    for _ in range(_TOKENS_PER_SPLIT):
        position = pmod("bucket", lit(SKETCH_TOKENS)).cast("int")
        members = members.withColumn(
            "bucket", xxhash64("bucket", _get_sketch_token("sketch", position))
        )
    return members.select("node", "bucket")


def _get_sketch_token(sketch_col: str, position: Column) -> Column:
    return substring(sketch_col, position * TOKEN_BYTES + 1, TOKEN_BYTES)


def _count_matching_tokens(one: str, other: str) -> Column:
    positions = sequence(lit(0), lit(SKETCH_TOKENS - 1))
    return size(
        F.filter(
            positions,
            lambda position: _get_sketch_token(one, position)
            == _get_sketch_token(other, position),
        )
    )


def _binomial_quantile(trials: int, success_prob: float, alpha: float) -> int:
    """Return the largest success count that is reached with probability at least 1 - ``alpha``."""
    cdf = 0.0
    for successes in range(trials):
        cdf += (
            math.comb(trials, successes)
            * success_prob**successes
            * (1 - success_prob) ** (trials - successes)
        )
        if cdf > alpha:
            return successes
    return trials


def _union_by_name(dfs: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
