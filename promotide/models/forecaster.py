"""Sales forecaster that combines feature encoding, a point model and an uncertainty model."""

from dataclasses import dataclass, field, replace
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from promotide.domain import (
    AFTER_PROMOTION,
    CONFIDENCE,
    PLAN,
    PROMOTION,
    WIDTH_THRESHOLDS,
    SalesKind,
)
from promotide.models.boosting import BoostedTrees, TreeEnsemble
from promotide.models.ensemble import BaggedTrees, MemberEnsemble
from promotide.models.inputs import (
    AFTER_PROMOTION_INPUTS,
    PROMOTION_INPUTS,
    Encoder,
    Inputs,
)
from promotide.models.leaves import MAX_DEPTH, LeafTable
from promotide.models.linear import HuberRegression, LinearModel
from promotide.models.training_data import NotEnoughRows
from promotide.operators import intervals
from promotide.tasks import run_concurrently

# Adding a leaf to the lookup table costs about as much as traversing its tree for a few hundred rows.
_MIN_ROWS_PER_TABULATED_LEAF = 1_000


@dataclass(frozen=True)
class ModelSpec:
    """Configuration of an unfitted model."""

    name: str
    kind: SalesKind
    inputs: Inputs
    learner: BoostedTrees | HuberRegression = BoostedTrees()
    uncertainty: BaggedTrees = BaggedTrees()
    log_target: bool = True
    confidence: float = CONFIDENCE

    def label(self) -> Column:
        """Return the training label, derived from the ``target`` column."""
        return F.log("target") if self.log_target else F.col("target")

    def in_units(self, output: Column) -> Column:
        """Convert model output to sales units by inverting the ``label`` transform."""
        return F.exp(output) if self.log_target else output

    def with_settings(self, **overrides: float | None) -> "ModelSpec":
        """Return a copy with the given learner hyperparameters overridden."""
        return replace(self, learner=replace(self.learner, **overrides))

    @classmethod
    def from_dict(cls, config: dict) -> "ModelSpec":
        """Rebuild a spec from ``dataclasses.asdict`` output, including after a JSON round trip."""
        return cls(
            name=config["name"],
            kind=SalesKind(**config["kind"]),
            inputs=Inputs(
                **{group: tuple(names) for group, names in config["inputs"].items()}
            ),
            learner=(HuberRegression if "delta" in config["learner"] else BoostedTrees)(
                **config["learner"]
            ),
            uncertainty=BaggedTrees(**config["uncertainty"]),
            log_target=config["log_target"],
            confidence=config["confidence"],
        )


PROMOTION_MODEL = ModelSpec("promo", PROMOTION, PROMOTION_INPUTS)
AFTER_PROMOTION_MODEL = ModelSpec(
    "after_promo",
    AFTER_PROMOTION,
    AFTER_PROMOTION_INPUTS,
    BoostedTrees(iterations=120, depth=4, learning_rate=0.1),
)
# Shallower trees that converge in fewer iterations, for comparisons between many fits.
COMPARISON_MODEL = PROMOTION_MODEL.with_settings(
    iterations=120, depth=4, learning_rate=0.1
)


@dataclass(frozen=True)
class Provenance:
    """Training metadata: the row count, the last plan trained on, and whether any rows were held out.

    ``last_seen_plan`` is the last plan whose targets influenced the model, even if only through row selection.
    """

    n_fit: int
    last_fit_plan: int
    last_seen_plan: int
    fitted_on_all_data: bool = False


@dataclass(frozen=True)
class Forecaster:
    """A fitted model. Rows are scored independently, so both batch and streaming DataFrames are supported.

    With ``in_bulk``, boosted trees are converted to a lookup table on first use to avoid per-row tree traversal.
    """

    spec: ModelSpec
    encoder: Encoder
    provenance: Provenance
    point_model: TreeEnsemble | LeafTable | LinearModel
    ensemble: MemberEnsemble | None = None
    in_bulk: bool = field(default=False, compare=False)

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        spec: ModelSpec,
        uncertainty: bool = False,
        encoder: Encoder | None = None,
    ) -> "Forecaster":
        """Fit on the features and ``target``. ``train_df`` is scanned repeatedly, so checkpoint it first."""
        row_count, last_plan = train_df.agg(F.count("*"), F.max(PLAN)).first()
        if not row_count:
            raise NotEnoughRows("There are no training rows")
        encoder = encoder or Encoder.fit(train_df, spec.inputs)
        learners = [spec.learner, spec.uncertainty] if uncertainty else [spec.learner]
        fit_tasks = [
            partial(learner.fit, train_df, encoder, spec.label())
            for learner in learners
        ]
        return cls(
            spec,
            encoder,
            Provenance(row_count, last_plan, last_plan),
            *run_concurrently(train_df.sparkSession, fit_tasks),
        )

    def with_uncertainty(self, train_df: DataFrame) -> "Forecaster":
        """The same model with an uncertainty model. ``rows`` must be those that the point model was fitted to."""
        return replace(
            self,
            ensemble=self.spec.uncertainty.fit(
                train_df, self.encoder, self.spec.label()
            ),
        )

    def with_provenance(self, **updates: int | bool) -> "Forecaster":
        """Return a copy with the given provenance fields updated."""
        return replace(self, provenance=replace(self.provenance, **updates))

    def for_rescoring(self, spark: SparkSession) -> "Forecaster":
        """Return the model optimised for scoring many variants of each row. The result should not be saved."""
        if (
            not isinstance(self.point_model, TreeEnsemble)
            or self.spec.learner.depth > MAX_DEPTH
        ):
            return self
        return replace(
            self, point_model=LeafTable.of(spark, self.point_model, self.encoder)
        )

    def for_scoring(self, spark: SparkSession, row_count: int) -> "Forecaster":
        """Apply ``for_rescoring`` if ``row_count`` justifies the setup cost, otherwise return the model unchanged."""
        if not isinstance(self.point_model, TreeEnsemble):
            return self
        return (
            self.for_rescoring(spark)
            if row_count >= _MIN_ROWS_PER_TABULATED_LEAF * 2**self.spec.learner.depth
            else self
        )

    @cached_property
    def _scorer(self) -> TreeEnsemble | LeafTable | LinearModel:
        return (
            self.for_rescoring(SparkSession.active()).point_model
            if self.in_bulk
            else self.point_model
        )

    def with_output(self, df: DataFrame, name: str = "output") -> DataFrame:
        """Add the point model's output, on the scale of the label."""
        self.spec.inputs.require(df)
        return self._scorer.with_output(df, self.encoder, name)

    def with_prediction(self, df: DataFrame, name: str = "prediction") -> DataFrame:
        """Add the point forecast in sales units."""
        return self.with_output(df, name).withColumn(
            name, self.spec.in_units(F.col(name))
        )

    def with_interval(self, df: DataFrame) -> DataFrame:
        """Add the uncertainty model's moments and the unclipped prediction interval."""
        if self.ensemble is None:
            raise ValueError(
                f"The model {self.spec.name!r} was fitted without an uncertainty model"
            )
        self.spec.inputs.require(df)
        moments_df = intervals.with_ensemble_moments(
            self.ensemble.with_members(df, self.encoder)
        )
        return intervals.with_interval(
            moments_df, self.spec.confidence, self.spec.log_target
        )

    def forecast(
        self, df: DataFrame, cuts: intervals.WidthCuts = WIDTH_THRESHOLDS
    ) -> DataFrame:
        """Add the point forecast, bounds, interval width and uncertainty class to a DataFrame of features."""
        self.spec.inputs.require(df)
        # Pack the caller's columns into a struct to avoid name collisions with intermediate columns.
        packed_df = df.select(F.struct("*").alias("_row"), *self.spec.inputs.names)
        scored_df = self.with_interval(self.with_prediction(packed_df))
        return scored_df.select(
            "_row.*",
            *intervals.forecast_columns(self.spec.kind.name, F.col("prediction"), cuts),
        )
