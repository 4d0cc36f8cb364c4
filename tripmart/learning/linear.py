"""Helpers for using Spark ML linear models with column expressions."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import (
    GeneralizedLinearRegressionModel,
    LinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@contextmanager
def training_set(rows: DataFrame, columns: Sequence[str]) -> Iterator[DataFrame]:
    """Assemble ``columns`` into a ``features`` vector and cache the result during model fitting."""
    assembled_df = (
        VectorAssembler(inputCols=list(columns), outputCol="features")
        .transform(rows)
        .persist()
    )
    try:
        yield assembled_df
    finally:
        assembled_df.unpersist()


def linear_predictor(
    model: LinearRegressionModel | GeneralizedLinearRegressionModel,
    columns: Sequence[str],
) -> Column:
    """Return a fitted model's linear predictor as a Column, so scoring needs no feature vectors."""
    terms = (
        F.col(name) * float(weight) for name, weight in zip(columns, model.coefficients)
    )
    return sum(terms, F.lit(model.intercept))
