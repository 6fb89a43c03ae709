"""Top-k rankings. Each task keeps only its top k rows before the shuffle, which avoids a full sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, explode, lit, row_number, when


def top_n(df: DataFrame, order_by: Sequence[Column | str], limit: int) -> DataFrame:
    """Return the first ``limit`` rows in the given order, with a 1-based rank in ``place``."""
    return (
        df.orderBy(*order_by)
        .limit(limit)
        .withColumn("place", row_number().over(Window.orderBy(*order_by)))
    )


def rank_best_and_worst(
    scores: DataFrame,
    measure: str,
    highest_is_best: bool,
    limit: int,
    per: Sequence[str] = (),
) -> DataFrame:
    """Return the best and worst ``limit`` drivers for each ``per`` group in a single pass.

    Adds ``side`` (``best`` or ``worst``) and ``place``, most extreme first; ties are broken by ascending ID.
    """
    is_descending = col("side") == ("best" if highest_is_best else "worst")
    sort_key = when(is_descending, -col(measure)).otherwise(col(measure))
    window = Window.partitionBy(*per, "side").orderBy(sort_key, "driver_id")
    return (
        scores.withColumn("side", explode(lit(["best", "worst"])))
        .withColumn("place", row_number().over(window))
        .filter(col("place") <= limit)
        .select(
            *per, "side", "place", *(name for name in scores.columns if name not in per)
        )
    )
