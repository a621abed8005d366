"""Point forecast model using Spark ML's gradient-boosted trees with squared loss."""

from dataclasses import dataclass

from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promotide.models.inputs import Encoder
from promotide.models.training_data import FEATURES, LABEL, TreeData

# Periodically checkpoint the residuals to the shared directory to truncate their lineage.
_TREES_PER_CHECKPOINT = 10


@dataclass(frozen=True)
class TreeEnsemble:
    """Fitted boosted trees whose prediction is ``intercept`` plus the weighted sum of the tree outputs."""

    intercept: float
    trees: GBTRegressionModel

    def with_output(self, df: DataFrame, encoder: Encoder, name: str) -> DataFrame:
        """Add the model's output as the column ``name``."""
        scored_df = self.trees.transform(df.select("*", encoder.vector(FEATURES)))
        prediction_col = self.trees.getPredictionCol()
        return scored_df.withColumn(name, F.col(prediction_col) + self.intercept).drop(
            FEATURES, prediction_col
        )


@dataclass(frozen=True)
class BoostedTrees:
    """Hyperparameters for the boosted trees. The defaults match the production model.

    Each iteration fits a tree to the residuals and adds it with weight ``learning_rate``. Spark ML fits its
    trees to twice the residuals, so the step size is half the learning rate. The first tree always has weight 1.
    """

    iterations: int = 311
    depth: int = 6
    learning_rate: float = 0.0872
    column_share: float = 0.45
    row_share: float = 1.0
    min_leaf_rows: int = 20
    seed: int = 123

    def __post_init__(self) -> None:
        if self.iterations < 1 or not 0 < self.learning_rate <= 1:
            raise ValueError(
                f"Boosting needs at least one tree and a learning rate in (0, 1]: {self}"
            )

    def fit(self, train_df: DataFrame, encoder: Encoder, label: Column) -> TreeEnsemble:
        """Fit the trees sequentially, with one pass over the data per level of each tree."""
        return self.fit_prepared(TreeData.prepare(train_df, encoder, label), encoder)

    def fit_prepared(self, data: TreeData, encoder: Encoder) -> TreeEnsemble:
        """Fit on data already prepared with ``encoder``. The data can be reused across fits."""
        booster = GBTRegressor(
            featuresCol=FEATURES,
            labelCol=LABEL,
            maxIter=self.iterations,
            maxDepth=self.depth,
            maxBins=encoder.bins,
            stepSize=self.learning_rate / 2,
            minInstancesPerNode=self.min_leaf_rows,
            featureSubsetStrategy=str(float(self.column_share)),
            subsamplingRate=self.row_share,
            checkpointInterval=_TREES_PER_CHECKPOINT,
            seed=self.seed,
        )
        return TreeEnsemble(
            data.mean, booster.fit(data.rows).setPredictionCol("_tree_total")
        )
