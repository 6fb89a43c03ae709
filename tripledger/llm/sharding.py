"""Build contiguous shards of roughly equal byte size from global prefix sums, without Python UDFs."""

import json
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    col,
    expr,
    floor,
    from_json,
    get,
    lit,
    octet_length,
    percentile_approx,
    row_number,
    shiftright,
    when,
    zeroifnull,
)

from tripledger.llm.tables import (
    DOCUMENT_KEY,
    PassthroughColumns,
    get_shuffle_partitions,
)


def assign_shards(docs: DataFrame, num_shards: int) -> DataFrame:
    """Add each document's ``size``, ``shard`` and ``slot`` (a consecutive, zero-based index within the shard).

    The size is the UTF-8 length of ``text`` plus one separator byte. Documents are ordered by ``doc_id``, their
    total byte range is split evenly, and each document is assigned to the shard containing its midpoint.
    A shard therefore deviates from the mean size by at most the size of the largest document.

    Rows are range-partitioned into slices with similar row counts. Only two totals per slice are collected to the
    driver; each slice adds its running sum to the total of the preceding slices. The text is shuffled once.

    Null text has size 1. Null ids sort last. Rows with the same id are ordered by a hash of their text, and each
    duplicate row gets its own slot. A text larger than a shard is not split, so shards may be empty. Other columns
    pass through unless an output column has the same name. Empty input returns an empty DataFrame.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    passthrough = PassthroughColumns(docs)
    num_slices = get_shuffle_partitions(docs.sparkSession)
    df = passthrough.documents().withColumn(
        "size", zeroifnull(octet_length("text")).cast("long") + 1
    )
    df = df.withColumn(
        "slice", _assign_slice(_compute_slice_boundaries(df, num_slices))
    )

    slice_totals = {
        slice_id: totals
        for slice_id, *totals in df.groupBy("slice")
        .agg(F.sum("size"), F.count("*"))
        .collect()
    }
    sizes, counts = zip(
        *(slice_totals.get(slice_id, (0, 0)) for slice_id in range(num_slices)),
        strict=True,
    )
    byte_offsets = [0, *accumulate(sizes)]
    row_offsets = [0, *accumulate(counts)]

    shard_offsets = _compute_shard_offsets(df, num_shards, byte_offsets, row_offsets)
    slot = _lookup(row_offsets, "slice") + col("rank") - _lookup(shard_offsets, "shard")
    return passthrough.restore(
        _assign_shards(df, num_shards, byte_offsets),
        size=col("size"),
        shard=col("shard"),
        slot=slot,
    )


def write_shards(docs: DataFrame, num_shards: int, output_path: str) -> None:
    """Write a new Parquet table partitioned by ``shard``, with each file sorted by ``slot``."""
    assign_shards(docs, num_shards).sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(output_path)


def _compute_slice_boundaries(df: DataFrame, num_slices: int) -> list[int]:
    """Return boundary ids that split the rows roughly evenly. They affect load balancing only, not the result."""
    percentiles = _literal_array(
        [slice_id / num_slices for slice_id in range(num_slices)], "double"
    )
    quantiles = df.agg(
        percentile_approx("doc_order", percentiles, max(1000, 4 * num_slices))
    ).first()[0]
    return (quantiles or [])[1:]


def _assign_slice(boundaries: list[int]) -> Column:
    """Return a row's slice. A skewed id that spans several boundaries is spread across their slices by hash."""
    doc_order = col("doc_order")
    boundary_ids = _literal_array(boundaries)
    steps = _literal_array(
        [1 << bit for bit in reversed(range(len(boundaries).bit_length()))], "int"
    )

    def binary_search(predicate) -> Column:
        return aggregate(
            steps,
            lit(0),
            lambda n, step: when(
                predicate(get(boundary_ids, n + step - 1)), n + step
            ).otherwise(n),
        )

    first_slice = binary_search(lambda bound: bound < doc_order)
    last_slice = binary_search(lambda bound: bound <= doc_order)
    hash_fraction = shiftright("doc_hash", 32) / 2**32 + 0.5
    return (first_slice + floor(hash_fraction * (last_slice - first_slice + 1))).cast(
        "int"
    )


def _assign_shards(
    df: DataFrame, num_shards: int, byte_offsets: list[int]
) -> DataFrame:
    """Add each row's ``shard`` and its ``rank`` within its slice."""
    slice_window = Window.partitionBy("slice").orderBy(*DOCUMENT_KEY, "size")
    end_byte = _lookup(byte_offsets, "slice") + F.sum("size").over(
        slice_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    shard = expr(
        f"CAST(2 * end_byte - size AS DECIMAL(20)) * {num_shards} DIV {2 * max(byte_offsets[-1], 1)}"
    )
    return (
        df.repartitionById(len(byte_offsets) - 1, "slice")
        .withColumns(
            {"end_byte": end_byte, "rank": row_number().over(slice_window) - 1}
        )
        .withColumn("shard", shard.cast("int"))
    )


def _compute_shard_offsets(
    df: DataFrame, num_shards: int, byte_offsets: list[int], row_offsets: list[int]
) -> list[int]:
    """Return the starting row offset of each shard. Only slices that contain a shard boundary are sorted."""
    boundary_slices = {
        shard: bisect_right(byte_offsets, byte_offsets[-1] * shard // num_shards) - 1
        for shard in range(1, num_shards)
    }
    boundary_df = df.filter(
        array_contains(
            _literal_array(sorted(set(boundary_slices.values())), "int"), col("slice")
        )
    )
    counts_by_slice = defaultdict(list)
    for slice_id, shard, count in (
        _assign_shards(boundary_df, num_shards, byte_offsets)
        .groupBy("slice", "shard")
        .count()
        .collect()
    ):
        counts_by_slice[slice_id].append((shard, count))
    return [0] + [
        row_offsets[slice_id]
        + sum(
            count
            for other_shard, count in counts_by_slice[slice_id]
            if other_shard < shard
        )
        for shard, slice_id in boundary_slices.items()
    ]


def _lookup(values: Sequence[int], index_col: str) -> Column:
    return get(_literal_array(values), col(index_col))


def _literal_array(values: Sequence[float], element_type: str = "long") -> Column:
    """Build an array literal with a single JVM call instead of one call per element."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")
