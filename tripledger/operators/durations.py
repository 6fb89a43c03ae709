"""Multiplicative duration model with factors such as location and truck driver.

Fitting uses only aggregations, one pass per factor, so it scales to any number of drivers and locations
and is deterministic for a given training set.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import exp, expr, ln

from tripledger.operators.skew import GroupLookup

# Pseudo-count of zero-effect rows, which shrinks the estimates for rare values towards the mean.
_PRIOR_ROWS = 3

# Clip log residuals to this magnitude so that an outlier, such as a truck left overnight, does not distort its group.
_MAX_LOG_ERROR = 1.5


@dataclass(frozen=True)
class DurationModel:
    """Predicts ``actual_seconds`` as the product of ``size``, a base rate and one learned effect per factor.

    ``size`` is a positive column that is roughly proportional to duration, such as distance. A factor
    is a list of columns. Values not seen in training have no effect.
    """

    log_base_rate: float
    effects: Sequence[GroupLookup]

    @classmethod
    def fit(
        cls, train_df: DataFrame, factors: Sequence[Sequence[str]]
    ) -> DurationModel:
        """Fit the factors sequentially, each on the residuals of the previous ones."""
        log_base_rate = (
            train_df.selectExpr("avg(ln(actual_seconds / size))").first()[0] or 0.0
        )
        clipped_residual_sql = f"greatest(least(ln(actual_seconds) - log_estimate, {_MAX_LOG_ERROR}), -{_MAX_LOG_ERROR})"
        model = cls(log_base_rate, ())
        for group_keys in factors:
            effect = (
                model._estimate(train_df)
                .groupBy(*group_keys)
                .agg(
                    expr(
                        f"sum({clipped_residual_sql}) / (count(*) + {_PRIOR_ROWS}) AS effect"
                    ),
                    expr("count(*) AS seen"),
                )
            )
            model = cls(
                log_base_rate, (*model.effects, GroupLookup(effect, group_keys, "seen"))
            )
        return model

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_seconds``, which is always positive."""
        return self._estimate(df).select(
            *df.columns, exp("log_estimate").alias("predicted_seconds")
        )

    def _estimate(self, df: DataFrame) -> DataFrame:
        df = df.withColumn("log_estimate", ln("size") + self.log_base_rate)
        for effect in self.effects:
            df = effect.join(df, keep_unmatched=True).selectExpr(
                "* EXCEPT (log_estimate, effect, seen)",
                "log_estimate + coalesce(effect, 0) AS log_estimate",
            )
        return df
