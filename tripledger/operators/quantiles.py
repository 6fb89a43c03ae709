"""Exact medians and quantiles per group, for groups of any size.

Spark's built-in ``median`` and ``percentile`` collect all of a group's distinct values in one task, which does not
scale to skewed keys such as a shared account or the central depot. Here groups are counted first, and only small
ones are collected in full. For a large group, a distributed histogram brackets each quantile, and the bracket is
refined with finer bins until it contains few values; one pass is usually enough. Clamping all other values to the
bracket bounds then preserves the quantile while leaving few distinct values to collect.

The quantile q of n sorted values is at the zero-based position q * (n - 1), with linear interpolation.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    floor,
    get,
    log2,
    percentile,
    rint,
    signum,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from tripledger.operators.skew import GroupLookup
from tripledger.sources.scratch import materialize, staged

MAX_COLLECTED_VALUES = 100_000

# Bins per power-of-two interval in each pass. Each interval has 2 ** 52 doubles, so regardless of the data,
# a bin in the last pass contains fewer than 100,000 distinct values.
_RESOLUTIONS = (2.0**8, 2.0**22, 2.0**36)

# Lower bound on the base-2 exponent of any nonzero double.
_MIN_EXPONENT = -1075


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    also: Sequence[Column] = (),
    max_gathered: int = MAX_COLLECTED_VALUES,
) -> DataFrame:
    """Return one row per group with the aggregates in ``also`` and one column per entry of ``quantiles``.

    Keys must not be null. Null values are ignored, and a group without values has null quantiles.
    ``df`` is read at least twice, so stage it if it takes more than a scan to compute.
    """
    brackets = _bracket_large_groups(df, keys, value_col, quantiles, max_gathered)
    if brackets.is_empty:
        return _quantiles_by_sorting(df, keys, col(value_col), quantiles, also)

    large_group_quantiles = struct(
        *(
            percentile(_clamp_to_bracket(value_col, name), float(q)).alias(name)
            for name, q in quantiles.items()
        )
    )
    small_group_value = when(col("_group_size").isNull(), col(value_col))
    joined_df = brackets.join(df, keep_unmatched=True)
    return (
        _quantiles_by_sorting(
            joined_df,
            keys,
            small_group_value,
            quantiles,
            [*also, large_group_quantiles.alias("_large")],
        )
        .withColumns({name: coalesce(name, f"_large.{name}") for name in quantiles})
        .drop("_large")
    )


def staged_exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    also: Sequence[Column] = (),
) -> DataFrame:
    """Temporarily stage an expensive DataFrame, run ``exact_quantiles`` on it and materialize the result."""
    with staged(df) as staged_df:
        return materialize(exact_quantiles(staged_df, keys, value_col, quantiles, also))


def _quantiles_by_sorting(
    df: DataFrame,
    keys: Sequence[str],
    value_expr: Column,
    quantiles: Mapping[str, float],
    also: Sequence[Column],
) -> DataFrame:
    def interpolate_quantile(q: float) -> Column:
        position = (size("_sorted") - 1) * float(q)
        low, high = (
            get("_sorted", round_fn(position).cast("int")) for round_fn in (floor, ceil)
        )
        weight = position % 1
        return when(low == high, low).otherwise(low * (1 - weight) + high * weight)

    return (
        df.groupBy(*keys)
        .agg(*also, sort_array(collect_list(value_expr)).alias("_sorted"))
        .withColumns({name: interpolate_quantile(q) for name, q in quantiles.items()})
        .drop("_sorted")
    )


def _bracket_large_groups(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    max_gathered: int,
) -> GroupLookup:
    """Return each large group's ``_group_size`` and per-quantile bounds ``_low_<name>`` and ``_high_<name>``."""
    null_bounds = (
        f"DOUBLE(NULL) AS _{bound}_{name}"
        for name in quantiles
        for bound in ("low", "high")
    )
    group_sizes = df.groupBy(*keys).agg(count(value_col).alias("_group_size"))
    large_groups = group_sizes.filter(col("_group_size") > max_gathered).selectExpr(
        "*", *null_bounds
    )
    brackets = GroupLookup(large_groups, keys, "_group_size")
    if brackets.is_empty:
        return brackets
    needs_refinement = " OR ".join(
        f"_inside_{name} > {max_gathered}" for name in quantiles
    )
    for resolution in _RESOLUTIONS:
        histogram = _build_histogram(
            brackets.join(df.dropna(subset=value_col)),
            keys,
            value_col,
            quantiles,
            resolution,
        )
        brackets = GroupLookup(
            _find_quantile_brackets(histogram, keys, quantiles), keys, "_group_size"
        )
        if brackets.facts.filter(needs_refinement).isEmpty():
            break
    return brackets


def _build_histogram(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    resolution: float,
) -> DataFrame:
    """Build a histogram with equal-width log-scale bins inside the brackets and one bin per range outside them."""
    fine_bin = zeroifnull(
        signum(value_col) * rint((log2(F.abs(value_col)) - _MIN_EXPONENT) * resolution)
    )
    bins = (
        when(col(value_col) < col(f"_low_{name}"), -math.inf)
        .when(col(value_col) > col(f"_high_{name}"), math.inf)
        .otherwise(fine_bin)
        .alias(f"_bin_{name}")
        for name in quantiles
    )
    return (
        df.groupBy(*keys, "_group_size", *bins)
        .agg(
            count("*").alias("_count"),
            F.min(value_col).alias("_lowest"),
            F.max(value_col).alias("_highest"),
        )
        .withColumn(
            "_so_far",
            F.sum("_count").over(Window.partitionBy(*keys).orderBy("_lowest")),
        )
    )


def _find_quantile_brackets(
    histogram: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Bracket each quantile by the one or two bins that contain the values on either side of its position."""
    aggregates = []
    for name, q in quantiles.items():
        position = f"(_group_size - 1) * {q}D"
        in_bracket = (
            f"_so_far - _count <= ceil({position}) AND floor({position}) < _so_far"
        )
        aggregates += [
            f"min(_lowest) FILTER (WHERE {in_bracket}) AS _low_{name}",
            f"max(_highest) FILTER (WHERE {in_bracket}) AS _high_{name}",
            f"sum(_count) FILTER (WHERE {in_bracket} AND _lowest < _highest) AS _inside_{name}",
        ]
    return histogram.groupBy(*keys, "_group_size").agg(*map(expr, aggregates))


def _clamp_to_bracket(value_col: str, name: str) -> Column:
    clamped = f"least(greatest({value_col}, _low_{name}), _high_{name})"
    return expr(f"IF(_group_size IS NULL OR {value_col} IS NULL, NULL, {clamped})")
