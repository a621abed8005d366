"""Feature drift between the promotion model's training data and the data it scores."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promotide.domain import UPCOMING_PLAN, DEFAULT_BACKTEST, Backtest
from promotide.models.inputs import PROMOTION_INPUTS, Inputs
from promotide.operators.joins import GroupSummary
from promotide.operators.ordering import with_running_total
from promotide.plans.evaluation import promotion_training_rows
from promotide.plans.features import planned_features
from promotide.plans.requests import as_model_inputs, request_features
from promotide.sources.memory import create_local_df
from promotide.sources.tables import Tables
from promotide.sources.workspace import checkpoint

_DRIFT_KEYS = ["population", "feature"]
_SIDES = ("train", "scored")
_DECIMALS = 4


def _value_counts(
    train_df: DataFrame, populations: dict[str, DataFrame], inputs: Inputs
) -> DataFrame:
    """Count each ``number`` or ``category`` value in the training and scoring data, per population and feature."""
    stack_args = [
        f"'{name}', double(NULL), string({name})" for name in inputs.categorical
    ]
    stack_args += [
        f"'{name}', round(double({name}), {_DECIMALS}), string(NULL)"
        for name in inputs.numeric
    ]
    stack_expr = f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (feature, number, category)"
    dfs = [
        df.selectExpr(f"{side} AS side", stack_expr)
        for side, df in enumerate([train_df, *populations.values()])
    ]
    population_counts = [
        F.struct(
            F.lit(name).alias("population"),
            F.count_if(F.col("side") == side).alias("scored"),
        )
        for side, name in enumerate(populations, start=1)
    ]
    return (
        reduce(DataFrame.union, dfs)
        .groupBy("feature", "number", "category")
        .agg(
            F.expr("count_if(side = 0) AS train"),
            F.array(*population_counts).alias("populations"),
        )
        .selectExpr("feature", "number", "category", "train", "inline(populations)")
        .withColumn("is_null", F.expr("number IS NULL AND category IS NULL"))
    )


def input_drift(
    train_df: DataFrame, populations: dict[str, DataFrame], inputs: Inputs
) -> DataFrame:
    """Compare each feature's distribution of non-null values between each named population and ``train_df``.

    For numeric features, rounded to four decimals, ``distance`` is the Kolmogorov-Smirnov statistic and ``n_unseen``
    counts the rows outside the training range. For categorical features, they are the total variation distance and
    the number of rows with a category unseen in training. Both are null if either dataset has no non-null values.
    """
    counts_df = checkpoint(_value_counts(train_df, populations, inputs))
    totals = GroupSummary(
        counts_df.groupBy(*_DRIFT_KEYS).agg(
            *[F.expr(f"sum({side}) AS n_{side}") for side in _SIDES],
            *[F.expr(f"sum(if(is_null, {side}, 0)) AS null_{side}") for side in _SIDES],
            F.expr("min(number) FILTER (WHERE train > 0) AS low"),
            F.expr("max(number) FILTER (WHERE train > 0) AS high"),
        ),
        _DRIFT_KEYS,
    )
    freq_diffs_df = (
        totals.attach(counts_df.where("NOT is_null"))
        .where("n_train > null_train AND n_scored > null_scored")
        .withColumn(
            "gap",
            F.expr(
                "train / (n_train - null_train) - scored / (n_scored - null_scored)"
            ),
        )
    )
    numeric_groups = with_running_total(
        freq_diffs_df.where("number IS NOT NULL"), _DRIFT_KEYS, ["number"], "gap"
    ).groupBy(*_DRIFT_KEYS)
    categorical_groups = freq_diffs_df.where("category IS NOT NULL").groupBy(
        *_DRIFT_KEYS
    )
    distances_df = numeric_groups.agg(
        F.expr("least(max(abs(before + gap)), 1) AS distance"),
        F.expr("sum(if(number BETWEEN low AND high, 0, scored)) AS n_unseen"),
    ).union(
        categorical_groups.agg(
            F.expr("least(sum(abs(gap)) / 2, 1)"),
            F.expr("sum(if(train > 0, 0, scored))"),
        )
    )
    key_rows = [
        {"population": population, "feature": name}
        for population in populations
        for name in inputs.names
    ]
    count_columns = [f"{prefix}_{side}" for prefix in ("n", "null") for side in _SIDES]
    return (
        create_local_df(
            train_df.sparkSession, key_rows, "population string, feature string"
        )
        .join(totals.rows, _DRIFT_KEYS, "left")
        .join(distances_df, _DRIFT_KEYS, "left")
        .select(*_DRIFT_KEYS, *count_columns, "distance", "n_unseen")
        .fillna(0, count_columns)
    )


def input_drift_report(
    spark: SparkSession,
    data_dir: str,
    *,
    plan: int = UPCOMING_PLAN,
    base_set_path: str | None = None,
    backtest: Backtest = DEFAULT_BACKTEST,
) -> DataFrame:
    """Report feature drift in the upcoming plan and planner requests against the promotion model's training data."""
    tables = Tables(spark, data_dir)
    populations = {
        "coming_plan": planned_features(tables, plan),
        "requests": as_model_inputs(
            request_features(spark, data_dir, base_set_path=base_set_path)
        ),
    }
    return input_drift(
        promotion_training_rows(tables, backtest, PROMOTION_INPUTS.names),
        populations,
        PROMOTION_INPUTS,
    )
