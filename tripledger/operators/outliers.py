"""Robust outlier scores for rows with several skewed measures, such as times and distances."""

import math
from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    asinh,
    col,
    greatest,
    lit,
    signum,
    struct,
)

from tripledger.sources.scratch import materialize

# The spread on each side of the median is estimated from the quantile with this tail probability.
_TAIL_PROBABILITY = 0.05
_TAIL_Z_SCORE = NormalDist().inv_cdf(1 - _TAIL_PROBABILITY)
_QUANTILE_ERROR = 0.001

# Floor for near-constant measures: one deviation is at least about 10% of the value.
_MIN_DEVIATION = 0.1


def score_outliers(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Replace the measures with the ``score``, ``measure``, ``value`` and ``typical_value`` of the most anomalous.

    Values are compared on an inverse hyperbolic sine scale, which is log-like but also handles zero
    and negative values. Centre and spread are estimated from quantiles, so outliers cannot mask
    themselves by inflating the spread. Null measures are ignored.
    """
    df = materialize(df)
    quantiles = df.approxQuantile(
        list(measures), [_TAIL_PROBABILITY, 0.5, 1 - _TAIL_PROBABILITY], _QUANTILE_ERROR
    )
    scores = [
        _score_measure(name, *(values or (0.0, 0.0, 0.0)))
        for name, values in zip(measures, quantiles, strict=True)
    ]
    other_cols = [name for name in df.columns if name not in measures]
    return df.select(*other_cols, array_max(array(*scores)).alias("worst")).select(
        *other_cols, "worst.*"
    )


def _score_measure(measure: str, low: float, median: float, high: float) -> Column:
    centre = math.asinh(median)
    lower_spread = max((centre - math.asinh(low)) / _TAIL_Z_SCORE, _MIN_DEVIATION)
    upper_spread = max((math.asinh(high) - centre) / _TAIL_Z_SCORE, _MIN_DEVIATION)
    difference = signum(measure) * asinh(F.abs(measure)) - centre
    return struct(
        greatest(difference / upper_spread, difference / -lower_spread).alias("score"),
        lit(measure).alias("measure"),
        col(measure).alias("value"),
        lit(median).alias("typical_value"),
    )
