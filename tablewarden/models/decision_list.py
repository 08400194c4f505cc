"""A decision-list classifier: each row gets the label of its highest-confidence matching rule.

See Yarowsky, "Decision Lists for Lexical Ambiguity Resolution" (1994). The list is a table with one rule per feature
value, trained with aggregations and applied with a join, so it never has to fit on one machine.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.operators.frames import explode_records, make_struct
from tablewarden.operators.joins import lookup_join
from tablewarden.operators.ordering import latest_per_key
from tablewarden.sources.store import Store

RULES_TABLE = "rules"

# Pseudo-count of misclassifications added to every rule, which lowers the confidence of rules with low support.
PRIOR_MISSES = 1.0

# A constant feature present in every row. Its rule predicts the majority label when no other rule matches.
_DEFAULT_FEATURE = "default"


@dataclass(frozen=True)
class DecisionList:
    """`clues` maps feature names to string expressions. `rules` has columns `clue`, `value`, `label`, `confidence`."""

    clues: Mapping[str, Column]
    rules: DataFrame

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Mapping[str, Column],
        label_col: str,
        known_labels: DataFrame,
    ) -> DecisionList:
        """Learn rules for `label_col`. The single-column `known_labels` supplies a default even if `df` is empty."""
        observed = df.select(
            _explode_features(features),
            F.col(label_col).alias("label"),
            F.lit(1).alias("n_rows"),
        ).dropna()
        defaults = known_labels.toDF("label").select(
            _explode_features({}), "label", F.lit(0).alias("n_rows")
        )
        counts = (
            observed.unionByName(defaults)
            .groupBy("clue", "value", "label")
            .agg(F.sum("n_rows").alias("n_rows"))
        )
        top_labels = latest_per_key(
            counts, ["clue", "value"], ["n_rows", "label"], n_shown=F.sum("n_rows")
        )
        confidence = F.col("n_rows") / (F.col("n_shown") + PRIOR_MISSES)
        return cls(
            features,
            top_labels.select("clue", "value", "label", confidence.alias("confidence")),
        )

    @classmethod
    def load(cls, store: Store, features: Mapping[str, Column]) -> DecisionList:
        return cls(features, store.read(RULES_TABLE))

    def save(self, store: Store) -> Store:
        return store.publish({RULES_TABLE: self.rules})

    def predict(self, df: DataFrame, key: str) -> DataFrame:
        """Return one row per `key`, with the `label` and `confidence` of its highest-confidence matching rule."""
        feature_values = df.select(key, _explode_features(self.clues)).dropna()
        matched = lookup_join(
            feature_values, self.rules, ["clue", "value"], spread_by=[key]
        )
        return latest_per_key(
            matched.select(key, "label", "confidence"), [key], ["confidence", "label"]
        )


def _explode_features(features: Mapping[str, Column]) -> Column:
    return explode_records(
        make_struct(clue=name, value=value)
        for name, value in {**features, _DEFAULT_FEATURE: F.lit("")}.items()
    )
