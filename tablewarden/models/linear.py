"""Ridge regression with MLlib, on nullable numeric features and low-cardinality categorical features."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.functions.conform import finite_or_null
from tablewarden.operators.frames import union_all
from tablewarden.sources.store import Store

CATEGORY_HASH_BUCKETS = 256
RIDGE_PENALTY = 0.01

# Weight of the synthetic row that holds the prior. It only matters when there are no real training rows.
PRIOR_WEIGHT = 1e-6


@dataclass(frozen=True)
class FeatureSpec:
    """A model's input features: named numeric expressions and categorical string columns."""

    numbers: Mapping[str, Column]
    categories: Sequence[str]

    def encode(self, df: DataFrame) -> DataFrame:
        """Add the `features` vector. Null or non-finite values are imputed with 0 and set a missing-value indicator."""
        numeric = {}
        for name, expr in self.numbers.items():
            numeric[f"_{name}"] = F.coalesce(finite_or_null(expr), F.lit(0.0))
            numeric[f"_{name}_missing"] = finite_or_null(expr).isNull().cast("double")
        hasher = FeatureHasher(
            inputCols=list(self.categories),
            outputCol="_categories",
            numFeatures=CATEGORY_HASH_BUCKETS,
        )
        assembler = VectorAssembler(
            inputCols=[*numeric, "_categories"], outputCol="features"
        )
        return assembler.transform(hasher.transform(df.withColumns(numeric))).select(
            *df.columns, "features"
        )


@dataclass(frozen=True)
class LinearModel:
    inputs: FeatureSpec
    regression: LinearRegressionModel

    @classmethod
    def fit(
        cls, df: DataFrame, inputs: FeatureSpec, label_col: str, prior: float
    ) -> LinearModel:
        """Fit by solving the normal equations in one aggregation. If `df` is empty, the model predicts `prior`."""
        prior_row = df.sparkSession.range(1, numPartitions=1).select(
            F.lit(prior).alias(label_col), F.lit(PRIOR_WEIGHT).alias("_weight")
        )
        weighted = union_all([df.withColumn("_weight", F.lit(1.0)), prior_row])
        estimator = LinearRegression(
            labelCol=label_col,
            weightCol="_weight",
            regParam=RIDGE_PENALTY,
            solver="normal",
        )
        return cls(inputs, estimator.fit(inputs.encode(weighted)))

    @classmethod
    def load(cls, store: Store, inputs: FeatureSpec) -> LinearModel:
        return cls(
            inputs,
            LinearRegressionModel.load(f"{store.folder}/{store.notes['regression']}"),
        )

    def save(self, store: Store) -> Store:
        relative_path = f"regression/{uuid.uuid4().hex}"
        self.regression.save(f"{store.folder}/{relative_path}")
        return store.publish(notes={"regression": relative_path})

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        predictions = self.regression.transform(self.inputs.encode(df))
        return predictions.select(*df.columns, F.col("prediction").alias(output_col))
