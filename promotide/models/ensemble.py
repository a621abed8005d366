"""Uncertainty model: an ensemble in which each member predicts the label's mean and variance.

Each member is a tree trained on its own bootstrap sample, and returns the mean and variance of
the leaf that a row falls in. Members disagree where training data is sparse, and leaf variance
is high where sales are noisy.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promotide.models.inputs import Encoder
from promotide.models.training_data import FEATURES, LABEL, TreeData


@dataclass(frozen=True)
class MemberEnsemble:
    """Fitted ensemble whose members predict means relative to ``intercept``."""

    intercept: float
    forest: RandomForestRegressionModel

    @cached_property
    def _members(self) -> list[DecisionTreeRegressionModel]:
        return [
            tree.setFeaturesCol(FEATURES)
            .setPredictionCol(f"_mean_{index}")
            .setVarianceCol(f"_var_{index}")
            for index, tree in enumerate(self.forest.trees)
        ]

    def with_members(self, df: DataFrame, encoder: Encoder) -> DataFrame:
        """Add the ``member_means`` and ``member_vars`` array columns, matching the model output log format."""
        scored_df = df.select("*", encoder.vector(FEATURES))
        for member in self._members:
            scored_df = member.transform(scored_df)
        means_sql = ", ".join(
            f"{member.getPredictionCol()} + {self.intercept}D"
            for member in self._members
        )
        variances_sql = ", ".join(
            f"greatest({member.getVarianceCol()}, 0)" for member in self._members
        )
        return scored_df.select(
            *df.columns,
            F.expr(f"array({means_sql}) AS member_means"),
            F.expr(f"array({variances_sql}) AS member_vars"),
        )


@dataclass(frozen=True)
class BaggedTrees:
    """Hyperparameters for the uncertainty model. Leaves are kept large enough to estimate a variance."""

    members: int = 15
    depth: int = 8
    column_share: float = 0.7
    min_leaf_rows: int = 25
    seed: int = 123

    def fit(
        self, train_df: DataFrame, encoder: Encoder, label: Column
    ) -> MemberEnsemble:
        """Fit all members together, sharing passes over the data."""
        data = TreeData.prepare(train_df, encoder, label)
        forest = RandomForestRegressor(
            featuresCol=FEATURES,
            labelCol=LABEL,
            numTrees=self.members,
            maxDepth=self.depth,
            maxBins=encoder.bins,
            minInstancesPerNode=self.min_leaf_rows,
            featureSubsetStrategy=str(float(self.column_share)),
            seed=self.seed,
        )
        return MemberEnsemble(data.mean, forest.fit(data.rows))
