"""An additive model over categorical factors, fitted and applied with aggregations and joins.

A prediction is a baseline plus one effect per factor. Factors are fitted sequentially, each to
the residuals of the previous ones. An effect is shrunk towards zero for levels with few rows,
and is zero for unseen levels. Residuals are rounded before they are aggregated, so the fit
does not depend on how the rows are partitioned.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, percentile

from trendlens.functions.members import MAX_AGE, MIN_AGE
from trendlens.operators.joins import join_lookup_table
from trendlens.sources.scratch import materialize

CentreAggregator = Callable[[Column, Column], Column]


def weighted_mean(residual: Column, weight: Column) -> Column:
    """Return the weighted mean, which minimizes squared error."""
    weighted_sum = F.sum(residual.cast("decimal(12,4)") * weight)
    return weighted_sum.cast("double") / F.sum(weight)


def weighted_median(residual: Column, weight: Column) -> Column:
    """Round to integers and return the weighted median, which minimizes absolute error."""
    return percentile(F.round(residual).cast("int"), 0.5, weight)


def compute_baseline_age(train_df: DataFrame, agg_expr: Column) -> Column:
    """Evaluate an age aggregate as a literal, or the plausible range's midpoint for empty input."""
    (age,) = train_df.select(agg_expr).first()
    return lit((MIN_AGE + MAX_AGE) / 2 if age is None else age)


@dataclass(frozen=True)
class AdditiveModel:
    """A baseline expression (``start``) and one materialized table of level effects per factor."""

    start: Column
    effects: tuple[DataFrame, ...] = ()

    def fit_factor(
        self,
        df: DataFrame,
        factor_cols: Sequence[str],
        target_col: str,
        aggregator: CentreAggregator,
        weight: Column,
        shrinkage: float,
    ) -> AdditiveModel:
        """Return a new model with an additional factor, defined by the non-null ``factor_cols``.

        A level with ``shrinkage`` rows gets half of its observed effect.
        """
        residual = col(target_col) - col("_fitted")
        shrinkage_factor = F.sum(weight) / (F.sum(weight) + shrinkage)
        effect_df = (
            self.predict(df, "_fitted")
            .groupBy(*factor_cols)
            .agg((aggregator(residual, weight) * shrinkage_factor).alias("_effect"))
        )
        return AdditiveModel(self.start, (*self.effects, materialize(effect_df)))

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction as ``output_col``."""
        predictions = df.withColumn(output_col, self.start.cast("double"))
        for effect_df in self.effects:
            predictions = (
                join_lookup_table(
                    predictions, effect_df, effect_df.columns[:-1], spread_by=df.columns
                )
                .withColumn(output_col, col(output_col) + coalesce("_effect", lit(0.0)))
                .drop("_effect")
            )
        return predictions
