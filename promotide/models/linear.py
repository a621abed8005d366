"""Linear models: Huber regression, and surrogate models for analyses that need hundreds of fits or one per row.

A single Spark pass computes the Gram matrix of the terms and the label. Its size depends only on the
number of terms, and a model on any subset of them can be solved from it without another pass.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promotide.functions.arrays import dot_product
from promotide.models.inputs import Encoder

# A small ridge penalty keeps the normal equations solvable when terms are constant or collinear.
_RIDGE_PENALTY = 1.0

# Limit on the total Gram matrix entries of the models in one pass. The remaining models run in later passes.
_PRODUCTS_PER_PASS = 4_000_000


class Design:
    """Design matrix terms of a linear model: an intercept followed by each feature's terms."""

    def __init__(self, encoder: Encoder):
        terms_by_feature = encoder.linear_terms
        self.owners = [
            None,
            *(name for name, terms in terms_by_feature.items() for _ in terms),
        ]
        self.terms = F.array(
            F.lit(1.0), *(term for terms in terms_by_feature.values() for term in terms)
        )

    def products(self, df: DataFrame, label: Column) -> np.ndarray:
        """Compute the Gram matrix of the terms, with the label appended as the last column."""
        vector_col = array_to_vector(F.array_append(self.terms, label))
        vectors_df = MLUtils.convertVectorColumnsFromML(
            df.select(vector_col.alias("values"))
        )
        return (
            RowMatrix(vectors_df, numCols=len(self.owners) + 1)
            .computeGramianMatrix()
            .toArray()
        )

    def solve(
        self,
        gram: np.ndarray,
        rhs: np.ndarray | None = None,
        inputs: Sequence[str] | None = None,
    ) -> np.ndarray:
        """Solve the normal equations, by default for the label. Terms outside ``inputs`` get a coefficient of 0."""
        term_indices = [
            index
            for index, feature in enumerate(self.owners)
            if inputs is None or feature in (None, *inputs)
        ]
        penalty = np.diag([0.0] + [_RIDGE_PENALTY] * (len(term_indices) - 1))
        rhs = gram[:-1, -1] if rhs is None else rhs
        solution = np.zeros(len(self.owners))
        solution[term_indices] = np.linalg.solve(
            gram[np.ix_(term_indices, term_indices)] + penalty, rhs[term_indices]
        )
        return solution


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model with one coefficient per design matrix term."""

    coefficients: tuple[float, ...]

    def of(self, terms: Column) -> Column:
        """Return the model's output for an array column of terms."""
        return dot_product(
            terms,
            F.expr(f"array({', '.join(f'{value!r}D' for value in self.coefficients)})"),
        )

    def with_output(self, df: DataFrame, encoder: Encoder, name: str) -> DataFrame:
        """Add the model's output as the column ``name``."""
        return df.withColumn(name, self.of(Design(encoder).terms))


@dataclass(frozen=True)
class HuberRegression:
    """Linear regression with Huber loss: quadratic for residuals up to ``delta`` (on the label scale), then linear."""

    delta: float = 9.57
    tolerance: float = 1e-4

    def __post_init__(self) -> None:
        if min(self.delta, self.tolerance) <= 0:
            raise ValueError(
                f"The threshold and the tolerance must be positive: {self}"
            )

    def fit(self, train_df: DataFrame, encoder: Encoder, label: Column) -> LinearModel:
        """Fit a single model with these hyperparameters."""
        return fit_huber_models([self], train_df, encoder, label)[0]


def fit_huber_models(
    learners: Sequence[HuberRegression],
    train_df: DataFrame,
    encoder: Encoder,
    label: Column,
) -> list[LinearModel]:
    """Fit one model per learner by iteratively reweighted least squares (IRLS), sharing passes over the data.

    Each model starts from the least squares solution, downweights rows whose absolute residual exceeds its
    ``delta``, and is solved again until every coefficient changes by less than its ``tolerance``.
    """
    design = Design(encoder)
    gram = design.products(train_df, label)
    values_df = train_df.select(F.array_append(design.terms, label).alias("values"))
    deltas = np.array([learner.delta for learner in learners])
    coefficients = np.tile(design.solve(gram), (len(learners), 1))
    unconverged = np.isfinite(coefficients).all(axis=1)
    while unconverged.any():
        model_indices = np.flatnonzero(unconverged)[
            : max(_PRODUCTS_PER_PASS // gram.size, 1)
        ]
        corrections = _compute_gram_corrections(
            values_df, coefficients[model_indices], deltas[model_indices]
        )
        for position, model_index in enumerate(model_indices):
            solution = design.solve(gram - corrections.get(position, 0))
            unconverged[model_index] = (
                np.abs(solution - coefficients[model_index]).max()
                >= learners[model_index].tolerance
            )
            coefficients[model_index] = solution
    return [
        LinearModel(tuple(model_coefficients))
        for model_coefficients in coefficients.tolist()
    ]


def _compute_gram_corrections(
    values: DataFrame, coefficients: np.ndarray, deltas: np.ndarray
) -> dict[int, np.ndarray]:
    """Return the Huber weight correction to subtract from the Gram matrix, for each model that has outliers."""
    n_cols = coefficients.shape[1] + 1

    def sum_corrections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            rows = (
                batch["values"]
                .flatten()
                .to_numpy(zero_copy_only=False)
                .reshape(-1, n_cols)
            )
            for model_index, delta in enumerate(deltas):
                residuals = np.abs(rows @ np.append(coefficients[model_index], -1))
                outlier_indices = np.flatnonzero(residuals > delta)
                if outlier_indices.size:
                    scaled = rows[outlier_indices] * np.sqrt(
                        1 - delta / residuals[outlier_indices, None]
                    )
                    totals[model_index] = (
                        totals.get(model_index, 0.0) + (scaled.T @ scaled).ravel()
                    )
        if totals:
            yield pa.record_batch(
                {"model": list(totals), "excess": list(totals.values())}
            )

    corrections = (
        values.mapInArrow(sum_corrections, "model bigint, excess array<double>")
        .groupBy("model")
        .agg(
            vector_to_array(Summarizer.sum(array_to_vector(F.col("excess")))).alias(
                "excess"
            )
        )
        .toArrow()
    )
    matrices = [
        correction.reshape(n_cols, n_cols)
        for correction in corrections["excess"].to_numpy()
    ]
    return dict(zip(corrections["model"].to_pylist(), matrices, strict=True))


def with_outputs(
    df: DataFrame, encoder: Encoder, models: Sequence[LinearModel]
) -> DataFrame:
    """Explode each row into one row per model, adding the zero-based ``model`` index and its ``output``."""
    coefficients = np.column_stack([model.coefficients for model in models])

    @F.pandas_udf("array<double>")
    def score_batch(terms: pd.Series) -> pd.Series:
        return pd.Series(list(np.stack(terms) @ coefficients))

    return df.select(
        "*",
        F.posexplode_outer(score_batch(Design(encoder).terms)).alias("model", "output"),
    )


def compare_input_sets(
    train_df: DataFrame,
    test_df: DataFrame,
    encoder: Encoder,
    input_sets: Sequence[Sequence[str]],
) -> DataFrame:
    """Fit ln(``target``) by least squares on each feature set and return its test MAE and RMSE in sales units.

    The number of passes doesn't depend on the number of sets. ``input_set`` is each set's zero-based index.
    """
    design, label = Design(encoder), F.log("target")
    gram = design.products(train_df, label)
    coefficients = np.column_stack(
        [design.solve(gram, inputs=names) for names in input_sets]
    )

    def sum_errors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            predictions = np.exp(np.stack(batch["terms"]) @ coefficients)
            abs_errors = np.abs(predictions - batch[["target"]].to_numpy())
            sums = {
                "n": len(batch),
                "absolute": abs_errors.sum(axis=0),
                "squared": (abs_errors**2).sum(axis=0),
            }
            yield pd.DataFrame(sums).reset_index(names="input_set")

    return (
        test_df.select(design.terms.alias("terms"), "target")
        .mapInPandas(
            sum_errors, "input_set int, n bigint, absolute double, squared double"
        )
        .groupBy("input_set")
        .agg(
            F.expr("sum(absolute) / sum(n) AS test_mae"),
            F.expr("sqrt(sum(squared) / sum(n)) AS test_rmse"),
        )
    )
