"""Model feature definitions and their numeric encoding."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Minimum number of quantile bins used to choose split thresholds for a numeric feature.
_MIN_BINS = 32

# Lower than any real value, so a single split can isolate missing values.
_MISSING_VALUE_SENTINEL = -1e30


@dataclass(frozen=True)
class Inputs:
    """The feature columns of a model."""

    categorical: tuple[str, ...]
    numeric: tuple[str, ...]

    @property
    def names(self) -> list[str]:
        return [*self.categorical, *self.numeric]

    def without(self, name: str) -> "Inputs":
        """Return a copy without the feature ``name``."""
        return Inputs(
            tuple(feature for feature in self.categorical if feature != name),
            tuple(feature for feature in self.numeric if feature != name),
        )

    def require(self, df: DataFrame) -> None:
        """Raise ``ValueError`` if ``df`` is missing any feature column."""
        missing_cols = [name for name in self.names if name not in df.columns]
        if missing_cols:
            raise ValueError(
                f"The rows lack the model inputs: {', '.join(missing_cols)}"
            )


PROMOTION_INPUTS = Inputs(
    categorical=(
        "wshop_cd",
        "promotion_medium_type",
        "brand_type_cd",
        "tv_fg",
        "wt_avg_promo_type",
        "wt_avg_based_on",
    ),
    numeric=(
        "sell_off_horizon",
        "num_promo",
        "promo_date",
        "decay_50_daily_sales",
        "store_sales_wt",
        "wt_diff_in_sales_price",
        "decay_50_wt_avg_sum_sales",
        "decay_50_nl_avg_weekly_sales",
    ),
)

# Limited to features that are also available in a planner's request.
AFTER_PROMOTION_INPUTS = Inputs(
    categorical=(
        "wshop_cd",
        "promotion_medium_type",
        "nl_avg_based_on",
        "tv_fg",
        "brand_type_cd",
    ),
    numeric=(
        "sell_off_horizon",
        "nl_avg_weekly_sales",
        "decay_50_nl_avg_weekly_sales",
        "daily_sales_nl",
        "decay_50_daily_sales",
        "decay_50_wt_avg_sum_sales",
        "store_sales_wt",
        "nl_diff_75_in_sales_price",
    ),
)


def _numeric_input_sql(name: str) -> str:
    """Return SQL that casts a column to double and converts NaN, the pandas missing value marker, to null."""
    return f"nanvl(double({name}), NULL)"


@dataclass(frozen=True)
class Encoder:
    """Feature encoder using the categories seen in training. Categories compare as strings; null is a category."""

    inputs: Inputs
    categories: dict[str, list[str | None]]

    @classmethod
    def fit(cls, train_df: DataFrame, inputs: Inputs) -> "Encoder":
        """Collect the distinct values of each categorical feature in the training data."""
        inputs.require(train_df)
        categories = {name: [] for name in inputs.categorical}
        if categories:
            categorical_df = train_df.selectExpr(
                *[f"string({name}) AS {name}" for name in categories]
            )
            distinct_rows = (
                categorical_df.unpivot([], list(categories), "input", "value")
                .distinct()
                .collect()
            )
            for row in sorted(
                distinct_rows, key=lambda row: (row.value is not None, row.value)
            ):
                categories[row.input].append(row.value)
        return cls(inputs, categories)

    @property
    def bins(self) -> int:
        """Number of bins per feature that the trees need to distinguish all categories."""
        return max([_MIN_BINS, *map(len, self.categories.values())])

    def codes(self) -> Column:
        """Encode the features for tree models as an array of zero-based category indices and numeric values.

        Unseen categories are encoded as -1, which every split routes to the branch with more categories.
        """
        numeric_cols = [
            F.expr(f"coalesce({_numeric_input_sql(name)}, {_MISSING_VALUE_SENTINEL})")
            for name in self.inputs.numeric
        ]
        return F.array(
            *[self._code(name).cast("double") for name in self.inputs.categorical],
            *numeric_cols,
        )

    def vector(self, name: str) -> Column:
        """Return ``codes`` as a Spark ML vector, marking features with multiple categories as nominal."""
        nominal_attrs = [
            {"idx": index, "name": feature, "num_vals": len(self.categories[feature])}
            for index, feature in enumerate(self.inputs.categorical)
            if len(self.categories[feature]) > 1
        ]
        attributes = {
            "attrs": {"nominal": nominal_attrs} if nominal_attrs else {},
            "num_attrs": len(self.inputs.names),
        }
        return array_to_vector(self.codes()).alias(
            name, metadata={"ml_attr": attributes}
        )

    @cached_property
    def linear_terms(self) -> dict[str, list[Column]]:
        """Linear model terms for each feature.

        Categorical features are one-hot encoded. Numeric features get a missing value indicator and a
        signed log transform, which supports zero and negative values.
        """
        one_hot_terms = {
            name: [
                (self._code(name) == code).cast("double") for code in range(len(values))
            ]
            for name, values in self.categories.items()
        }
        numeric_terms = {
            name: [
                F.expr(f"double({_numeric_input_sql(name)} IS NULL)"),
                F.expr(
                    f"coalesce(sign({name}) * log1p(abs({_numeric_input_sql(name)})), 0)"
                ),
            ]
            for name in self.inputs.numeric
        }
        return {**one_hot_terms, **numeric_terms}

    def _code(self, name: str) -> Column:
        # Prefix non-null values so that the empty string can represent null.
        category_keys = [
            "" if value is None else f"={value}" for value in self.categories[name]
        ]
        return (
            F.array_position(
                F.lit(category_keys).cast("array<string>"),
                F.expr(f"coalesce('=' || {name}, '')"),
            )
            - 1
        )
