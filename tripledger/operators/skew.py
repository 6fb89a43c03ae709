"""Skew-resistant joins and running totals, for data where one key holds a large share of all rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lag,
    lit,
    max_by,
    octet_length,
    spark_partition_id,
    struct,
    zeroifnull,
)

from tripledger.sources.scratch import checkpoint, estimate_size_bytes

MAX_BROADCAST_BYTES = 64 << 20

# Estimated hash table size per row and per value, excluding string contents.
_BYTES_PER_ROW = 32
_BYTES_PER_VALUE = 16


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether ``rows`` is small enough to broadcast. Measuring it costs one full pass."""
    return (
        rows.agg(F.sum(_estimate_row_bytes(rows))).first()[0] or 0
    ) <= MAX_BROADCAST_BYTES


def outweighs_broadcast(rows: DataFrame) -> bool:
    """Return whether Spark's file-based size estimate for ``rows`` exceeds the broadcast limit."""
    return estimate_size_bytes(rows) > MAX_BROADCAST_BYTES


def broadcast_if_few(rows: DataFrame, num_rows: int) -> DataFrame:
    """Add a broadcast hint to numeric rows if their known count fits the limit; otherwise a join shuffles them."""
    return (
        broadcast(rows)
        if num_rows * _estimate_fixed_row_bytes(rows) <= MAX_BROADCAST_BYTES
        else rows
    )


class GroupLookup:
    """A lookup table with one row per group, for joining to data with heavily skewed group sizes.

    The lookup is checkpointed and measured once, and is broadcast if it fits in ``max_bytes``. If only k rows
    are guaranteed to fit, only the hot keys are broadcast: groups holding more than 1 / k of the total ``size``,
    of which there are at most k. The remaining groups are too small to overload a task, so they use a
    shuffle join.
    """

    def __init__(
        self,
        facts: DataFrame,
        keys: Sequence[str],
        size: str,
        max_bytes: int = MAX_BROADCAST_BYTES,
    ):
        self.facts = checkpoint(facts)
        self._keys = list(keys)
        row_bytes = _estimate_row_bytes(facts)
        total_bytes, max_row_bytes, total_size = self.facts.agg(
            F.sum(row_bytes), F.max(row_bytes), F.sum(size)
        ).first()
        self.is_empty = total_bytes is None
        can_broadcast = self.is_empty or total_bytes <= max_bytes
        self._is_hot = (
            None
            if can_broadcast
            else col(size) > total_size * max_row_bytes / max_bytes
        )

    def join(self, rows: DataFrame, keep_unmatched: bool = False) -> DataFrame:
        """Join the lookup columns to ``rows`` on the group keys."""
        join_type = "left" if keep_unmatched else "inner"
        if self._is_hot is None:
            return rows.join(broadcast(self.facts), self._keys, join_type)
        hot_lookup = broadcast(self.facts.filter(self._is_hot))
        cold_rows = rows.join(hot_lookup, self._keys, "left_anti").join(
            self.facts.filter(~self._is_hot), self._keys, join_type
        )
        return rows.join(hot_lookup, self._keys).unionByName(cold_rows)


def with_running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    totals: Mapping[str, str],
) -> DataFrame:
    """Add cumulative sums within each group, without sorting a whole group in one task.

    ``totals`` maps each new column to the column that it sums. Keys must not be null, and ``order`` must
    be unique within a group. Rows are evenly range-partitioned regardless of group boundaries; each partition
    computes local running totals and adds the group's total from earlier partitions as an offset.
    """
    partitioned = _range_partition(rows, [*keys, *order])
    offset_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy(*keys, "_slice")
        .agg(*(F.sum(source_col).alias(name) for name, source_col in totals.items()))
        .select(
            *keys,
            "_slice",
            *(
                F.sum(name).over(offset_window).alias(f"_carried_{name}")
                for name in totals
            ),
        )
        .dropna()
    )

    running_window = (
        Window.partitionBy("_slice", *keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_totals = partitioned.withColumns(
        {
            name: F.sum(source_col).over(running_window)
            for name, source_col in totals.items()
        }
    )
    # Only a partition's first group can start in an earlier one, so ``offsets`` has at most one row per partition.
    return local_totals.join(broadcast(offsets), [*keys, "_slice"], "left").select(
        *rows.columns,
        *((col(name) + zeroifnull(f"_carried_{name}")).alias(name) for name in totals),
    )


def with_previous_row(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add ``previous``, the preceding row in the group, or null. Partitions rows as in ``with_running_totals``."""
    partitioned = _range_partition(rows, [*keys, *order])
    row_struct = struct(*rows.columns)
    # One row per partition: the last row of the previous partition, used only if its group continues into this one.
    boundary_rows = (
        partitioned.groupBy("_slice")
        .agg(max_by(row_struct, struct(*keys, *order)).alias("_last"))
        .withColumn("_last", lag("_last").over(Window.orderBy("_slice")))
        .select("_slice", *(f"_last.{key}" for key in keys), "_last")
    )
    local_previous = lag(row_struct).over(
        Window.partitionBy("_slice", *keys).orderBy(*order)
    )
    return partitioned.join(broadcast(boundary_rows), ["_slice", *keys], "left").select(
        *rows.columns, coalesce(local_previous, "_last").alias("previous")
    )


def _range_partition(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    # Range boundaries are sampled. Checkpoint to keep them stable across reuse and retries.
    return checkpoint(
        rows.repartitionByRange(*order).withColumn("_slice", spark_partition_id())
    )


def _estimate_fixed_row_bytes(rows: DataFrame) -> int:
    return _BYTES_PER_ROW + _BYTES_PER_VALUE * len(rows.columns)


def _estimate_row_bytes(rows: DataFrame) -> Column:
    string_bytes = (
        zeroifnull(octet_length(name))
        for name, data_type in rows.dtypes
        if data_type == "string"
    )
    return sum(string_bytes, lit(_estimate_fixed_row_bytes(rows)))
