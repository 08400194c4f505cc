"""Additive regression on high-cardinality categorical features: a baseline plus one learned effect per feature.

The model is a table, trained with aggregations and applied with joins, so it never has to fit on one machine.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.operators.frames import union_all
from tablewarden.operators.joins import lookup_join
from tablewarden.sources.store import Store
from tablewarden.workspace import materialize

EFFECTS_TABLE = "effects"

# Pseudo-count of zero-effect rows added to every feature value, which shrinks rare values towards the baseline.
PRIOR_ROWS = 2.0


@dataclass(frozen=True)
class AdditiveModel:
    """`features` maps names to string expressions. `effects` has the columns `feature`, `value` and `effect`."""

    features: Mapping[str, Column]
    baseline: float
    effects: DataFrame

    @classmethod
    def fit(
        cls, df: DataFrame, features: Mapping[str, Column], target: Column
    ) -> AdditiveModel:
        """Fit each feature in turn to the residuals of the previous ones, so list coarse-grained features first.

        The input is scanned once and aggregated by combination of feature values.
        """
        group_totals = materialize(
            df.groupBy(*(value.alias(name) for name, value in features.items())).agg(
                F.count(target).alias("_n_rows"), F.sum(target).alias("_total")
            )
        )
        baseline = (
            group_totals.agg(F.try_divide(F.sum("_total"), F.sum("_n_rows"))).first()[0]
            or 0.0
        )
        fitted = group_totals.withColumn("_estimate", F.lit(baseline))
        effect_dfs = []
        residual_sum = F.sum(F.col("_total") - F.col("_estimate") * F.col("_n_rows"))
        for name in features:
            effects = materialize(
                fitted.where(F.isnotnull(name))
                .groupBy(F.col(name).alias("value"))
                .agg((residual_sum / (F.sum("_n_rows") + PRIOR_ROWS)).alias("effect"))
            )
            fitted = _add_effect(
                fitted, F.col(name), effects, "_estimate", list(features)
            )
            effect_dfs.append(
                effects.select(F.lit(name).alias("feature"), "value", "effect")
            )
        return cls(features, baseline, union_all(effect_dfs))

    @classmethod
    def load(cls, store: Store, features: Mapping[str, Column]) -> AdditiveModel:
        return cls(features, store.notes["baseline"], store.read(EFFECTS_TABLE))

    def save(self, store: Store) -> Store:
        return store.publish(
            {EFFECTS_TABLE: self.effects}, notes={"baseline": self.baseline}
        )

    def predict(self, df: DataFrame, key: str, output_col: str) -> DataFrame:
        """Add the prediction as `output_col`. Null or unseen feature values contribute zero."""
        df = df.withColumn(output_col, F.lit(self.baseline))
        for feature, value in self.features.items():
            df = _add_effect(
                df,
                value,
                self.effects.where(F.col("feature") == feature),
                output_col,
                [key],
            )
        return df


def _add_effect(
    df: DataFrame,
    value: Column,
    effects: DataFrame,
    output_col: str,
    keys: Sequence[str],
) -> DataFrame:
    lookup = effects.select(
        F.col("value").alias("_value"), F.col("effect").alias("_effect")
    )
    joined = lookup_join(
        df.withColumn("_value", value), lookup, ["_value"], "left", spread_by=keys
    )
    return joined.withColumn(
        output_col, F.col(output_col) + F.coalesce("_effect", F.lit(0.0))
    ).drop("_value", "_effect")
