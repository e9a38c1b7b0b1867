"""Fitted linear model weights that can be stored as a table and applied as a Spark expression."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Self

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, lit

from tillhouse.operators.frames import literal_rows

# Floating-point sums depend on task completion order. Round fitted values to suppress that noise.
LEARNED_DECIMALS = 6


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one weight per named term."""

    intercept: float
    weights: Mapping[str, float] = field(default_factory=dict)

    @classmethod
    def fit(
        cls,
        estimator: Estimator,
        df: DataFrame,
        terms: Mapping[str, Column],
        **columns: Column
    ) -> Self:
        """Fit a Spark ML linear estimator on ``terms``. ``columns`` supplies the label and any offset or weight."""
        features = array_to_vector(array(*terms.values())).alias("features")
        model = estimator.fit(
            df.select(
                features, *(column.alias(name) for name, column in columns.items())
            )
        )
        weights = (
            round(float(weight), LEARNED_DECIMALS) for weight in model.coefficients
        )
        return cls(
            round(model.intercept, LEARNED_DECIMALS),
            dict(zip(terms, weights, strict=True)),
        )

    def apply(self, terms: Mapping[str, Column]) -> Column:
        """Return the intercept plus the weighted sum of the terms."""
        return sum(
            (terms[name] * weight for name, weight in self.weights.items()),
            lit(self.intercept),
        )

    def as_rows(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per term and one for the intercept."""
        return literal_rows(
            spark,
            "term string, weight double",
            [("intercept", self.intercept), *self.weights.items()],
        )
