"""Exact Jaccard verification of candidates, counting links in bounded tiles without materializing the full edge list.

Sets in a neighbourhood are similar, so each is stored as its symmetric difference from a central set, the pivot.
This encoding preserves the symmetric difference between any two sets. Jaccard distance is a metric, so the sets
within half the maximum distance of the pivot (the core) are all linked to each other and need no comparison. The
remaining pairs are partitioned into tiles, which distributes even a single huge neighbourhood across the cluster.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count_if,
    explode,
    greatest,
    least,
    lit,
    max_by,
    octet_length,
    pmod,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from tripledger.llm import arrays, words
from tripledger.llm.components import LABELS, label_local_components
from tripledger.llm.shingles import shingle_sets
from tripledger.llm.tables import (
    aggregate_by_key,
    get_shuffle_partitions,
    stage_to_storage,
)

_DIFFERENCES = "node long, neighbourhood long, copies long, size long, is_core boolean, difference binary"

# Small blocks balance the load, but each set is replicated once per block, so block size grows with the neighbourhood.
_WANTED_BLOCKS = 16
_MIN_BLOCK_SETS = 128
_MAX_BLOCK_SETS = 1024
_MAX_BLOCK_BYTES = 4 << 20

_COLUMNS_AT_ONCE = 4096


def verify_links(
    members: DataFrame,
    shingle_size: int,
    threshold: float,
    exact_counts: bool,
    folder: str,
) -> DataFrame:
    """Return labels for ``merge_labels``, weighting each link by the linked set's number of copies.

    ``members`` has ``node``, ``neighbourhood``, ``text``, ``copies`` and ``centrality`` columns. If ``exact_counts``
    is false, the core expands to every set linked to the pivot, since they are all connected through it.
    """
    limit = Fraction(threshold).limit_denominator(1_000_000)
    pivots = aggregate_by_key(
        members,
        "neighbourhood",
        max_by("text", struct("centrality", "node")).alias("pivot"),
    )
    sets = members.join(pivots, "neighbourhood")
    radius = (1 - limit) / (2 if exact_counts else 1)
    sets = stage_to_storage(
        sets.mapInArrow(
            lambda batches: _compute_pivot_differences(batches, shingle_size, radius),
            _DIFFERENCES,
        ),
        folder,
    )

    is_core = col("is_core")
    core_blocks = col("core_blocks")
    outer_blocks = col("outer_blocks")
    block_layouts = aggregate_by_key(
        sets,
        "neighbourhood",
        _num_blocks(is_core).alias("core_blocks"),
        _num_blocks(~is_core).alias("outer_blocks"),
        F.sum(when(is_core, col("copies"))).alias("core_copies"),
        F.min(when(is_core, col("node"))).alias("core_label"),
    )
    sets = sets.join(block_layouts, "neighbourhood")
    core_labels = sets.filter(is_core).selectExpr(
        "node", "core_label AS label", "core_copies - copies AS links"
    )

    node_hash = xxhash64("node")
    block = when(is_core, pmod(node_hash, core_blocks)).otherwise(
        core_blocks + pmod(node_hash, outer_blocks)
    )
    partner_blocks = sequence(
        when(is_core, core_blocks).otherwise(0), core_blocks + outer_blocks - 1
    )
    # Assign each neighbourhood's tiles round-robin, since hash partitioning would skew the load across tasks.
    num_partitions = get_shuffle_partitions(members.sparkSession)
    tile_idx = (
        F.hash("neighbourhood")
        + shiftright(col("right") * (col("right") + 1), 1)
        + col("left")
    )
    tiles = (
        sets.filter(outer_blocks > 0)
        .withColumns({"block": block, "partner": explode(partner_blocks)})
        .withColumns(
            {"left": least("block", "partner"), "right": greatest("block", "partner")}
        )
        .withColumn("task", pmod(tile_idx, lit(num_partitions)).cast("int"))
        .repartitionById(num_partitions, "task")
        .groupBy("task", "neighbourhood", "left", "right")
        .agg(
            collect_list(struct("node", "block", "copies", "size", "difference")).alias(
                "members"
            )
        )
    )
    tile_labels = tiles.mapInArrow(
        lambda batches: _compare_tiles(batches, limit), LABELS
    )
    return core_labels.unionByName(tile_labels)


def _num_blocks(is_member: Column) -> Column:
    num_sets = count_if(is_member)
    total_bytes = F.sum(when(is_member, octet_length("difference")))
    target_blocks = least(num_sets / _MIN_BLOCK_SETS, lit(_WANTED_BLOCKS))
    return ceil(
        greatest(
            target_blocks, num_sets / _MAX_BLOCK_SETS, total_bytes / _MAX_BLOCK_BYTES
        )
    )


def _compute_pivot_differences(
    batches: Iterator[pa.RecordBatch], shingle_size: int, radius: Fraction
) -> Iterator[pa.RecordBatch]:
    for chunk in words.split_batches(batches):
        pivots = chunk["pivot"].dictionary_encode()
        pivot_sets = shingle_sets(pivots.dictionary, shingle_size)
        sizes, is_core, differences = [], [], []
        for shingles, pivot_idx in zip(
            shingle_sets(chunk["text"], shingle_size),
            pivots.indices.to_pylist(),
            strict=True,
        ):
            difference = np.setxor1d(
                shingles, pivot_sets[pivot_idx], assume_unique=True
            )
            union_size = (
                len(shingles) + len(pivot_sets[pivot_idx]) + len(difference)
            ) // 2
            sizes.append(len(shingles))
            is_core.append(len(difference) <= radius * union_size)
            differences.append(difference.tobytes())
        passthrough_cols = {
            name: chunk[name] for name in ("node", "neighbourhood", "copies")
        }
        yield pa.record_batch(
            {
                **passthrough_cols,
                "size": sizes,
                "is_core": is_core,
                "difference": differences,
            }
        )


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], limit: Fraction
) -> Iterator[pa.RecordBatch]:
    """Compare every member of each tile's left block with every member of its right block."""
    for batch in batches:
        offsets, members = arrays.unpack_list_array(batch["members"])
        *numeric_fields, differences = members.flatten()
        nodes, blocks, copies, sizes = (field.to_numpy() for field in numeric_fields)
        lengths = pc.binary_length(differences).to_numpy().astype(np.int64) // 8
        labels = nodes.copy()
        link_counts = np.zeros(len(nodes), np.int64)
        tiles = zip(
            pairwise(offsets.tolist()),
            batch["left"].to_pylist(),
            batch["right"].to_pylist(),
            strict=True,
        )
        for (start, end), left_block, right_block in tiles:
            left, right = (
                start + np.flatnonzero(blocks[start:end] == block)
                for block in (left_block, right_block)
            )
            if end - start < 2 or not len(left) or not len(right):
                continue
            intersection_sizes = _count_intersections(
                _flatten_sets(differences, left),
                lengths[left],
                _flatten_sets(differences, right),
                lengths[right],
            )
            sym_diff_sizes = (
                lengths[left, None] + lengths[right] - 2 * intersection_sizes
            )
            total_sizes = sizes[left, None] + sizes[right]
            adjacency = (total_sizes - sym_diff_sizes) * limit.denominator >= (
                total_sizes + sym_diff_sizes
            ) * limit.numerator
            adjacency &= left[:, None] != right
            link_counts[left], link_counts[right] = (
                adjacency @ copies[right],
                copies[left] @ adjacency,
            )
            rows, columns = adjacency.nonzero()
            labels[start:end] = label_local_components(
                nodes[start:end], left[rows] - start, right[columns] - start
            )
        yield pa.record_batch(
            {"node": nodes, "label": labels, "links": link_counts}
        ).filter(pa.array(link_counts > 0))


def _flatten_sets(sets: pa.Array, rows: np.ndarray) -> np.ndarray:
    return np.frombuffer(b"".join(sets.take(rows).to_pylist()), np.uint64)


def _count_intersections(
    left: np.ndarray, left_sizes: np.ndarray, right: np.ndarray, right_sizes: np.ndarray
) -> np.ndarray:
    """Compute the intersection size of every (left, right) pair of sets by multiplying incidence matrices."""
    intersection_sizes = np.zeros((len(left_sizes), len(right_sizes)), np.int64)
    common_values = np.intersect1d(
        arrays.distinct(left), arrays.distinct(right), assume_unique=True
    )
    for left_matrix, right_matrix in zip(
        _iter_incidence_blocks(left, left_sizes, common_values),
        _iter_incidence_blocks(right, right_sizes, common_values),
        strict=True,
    ):
        intersection_sizes += (left_matrix @ right_matrix.T).astype(np.int64)
    return intersection_sizes


def _iter_incidence_blocks(
    values: np.ndarray, sizes: np.ndarray, common_values: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the incidence matrix of sets by ``common_values`` in column blocks of bounded width."""
    if not len(common_values):
        return
    order = np.argsort(values)
    rows = arrays.parent_indices(sizes)[order]
    columns = np.searchsorted(common_values, values[order])
    is_common = (
        common_values[np.minimum(columns, len(common_values) - 1)] == values[order]
    )
    rows = rows[is_common]
    columns = columns[is_common]
    for start_col in range(0, len(common_values), _COLUMNS_AT_ONCE):
        block_slice = slice(
            *np.searchsorted(columns, [start_col, start_col + _COLUMNS_AT_ONCE])
        )
        matrix = np.zeros(
            (len(sizes), min(_COLUMNS_AT_ONCE, len(common_values) - start_col)),
            np.float32,
        )
        matrix[rows[block_slice], columns[block_slice] - start_col] = 1
        yield matrix
