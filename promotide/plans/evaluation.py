"""Backtesting: time-based train/test splits, evaluation segments and reference predictors to benchmark models."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from promotide.domain import (
    DECAY_RATES,
    DEFAULT_BACKTEST,
    EMBEDDINGS,
    LINE,
    LINE_SCHEMA,
    NO_DECAY,
    PLAN,
    PROMOTION,
    PROMOTION_WEEKS,
    SALES_KINDS,
    SHOP,
    TEST,
    TRAIN,
    Backtest,
    SalesKind,
    decayed_name,
)
from promotide.models.folds import DEFAULT_FOLDS, expanding_folds
from promotide.models.inputs import PROMOTION_INPUTS
from promotide.operators.errors import compare_predictors, share_within
from promotide.operators.joins import GroupSummary
from promotide.operators.profile import column_profile, numeric_columns
from promotide.operators.quantiles import estimated_quantiles, exact_quantiles
from promotide.plans.features import training_features
from promotide.sources.sinks import read_partitioned, store_partitioned
from promotide.sources.tables import Tables, filter_by_shops
from promotide.sources.workspace import checkpoint, new_scratch_path

# Historical sales quantiles: items below the low threshold are least sold, those above the high one most sold.
SEGMENT_QUANTILES = {"low_cut": 0.15, "high_cut": 0.85}

_VALID_ROW_FILTERS = {
    "wt": "target_wt > 0 AND wt_avg_promo_type IS NOT NULL",
    "nl": "target_nl > 0",
}
_MANAGER_ESTIMATES = {
    "wt": "double(promo_qty)",
    "nl": f"try_divide(after_promo_qty, double(sell_off_horizon) - {PROMOTION_WEEKS})",
}
_SPLIT_KEYS = ["kind", "split"]


def _unpivot_by_kind(
    kinds: Sequence[SalesKind], columns: Callable[[SalesKind], dict[str, str]]
) -> str:
    """Build a SQL generator expression that unpivots each sales kind's ``columns`` to shared names in one scan."""
    structs = [
        ", ".join(
            [
                f"'{kind.name}' AS kind",
                *(f"{expr} AS {alias}" for alias, expr in columns(kind).items()),
            ]
        )
        for kind in kinds
    ]
    return f"inline(array({', '.join(f'struct({fields})' for fields in structs)}))"


def training_set(
    tables: Tables,
    backtest: Backtest,
    keep: Sequence[str],
    baselines: bool = False,
    train_baselines: bool = True,
) -> DataFrame:
    """Read the backtest's stored training set, or build one that includes the feature columns in ``keep``."""
    if backtest.training_set_path:
        return filter_by_shops(
            read_partitioned(tables.spark, backtest.training_set_path), tables.shops
        )
    baseline_backtest = None if train_baselines else backtest
    return training_features(
        tables, not set(EMBEDDINGS).isdisjoint(keep), baselines, baseline_backtest
    )


def _backtest_lines(
    tables: Tables,
    backtest: Backtest,
    keep: Sequence[str],
    baselines: bool,
    train_baselines: bool,
) -> DataFrame:
    """Filter the training set to the lines used by the backtest and assign each a ``split``."""
    lines_df = training_set(tables, backtest, keep, baselines, train_baselines)
    if backtest.dropped_lines_path:
        dropped_df = read_partitioned(
            tables.spark, backtest.dropped_lines_path, StructType.fromDDL(LINE_SCHEMA)
        )
        lines_df = lines_df.join(dropped_df, LINE, "left_anti")
    is_train = F.col(PLAN) < backtest.first_test_plan
    is_test_shop = F.col(SHOP).isin(*backtest.shops)
    return (
        lines_df.where(F.col(PLAN) <= backtest.last_test_plan)
        .where(is_train | is_test_shop if backtest.pooled else is_test_shop)
        .withColumns(
            {
                "split": F.when(is_train, TRAIN).otherwise(TEST),
                "in_tested_shop": is_test_shop,
            }
        )
    )


def labelled_rows(
    tables: Tables,
    kinds: Sequence[SalesKind],
    backtest: Backtest,
    keep: Sequence[str] = (),
    baselines: bool = False,
    train_baselines: bool = True,
) -> DataFrame:
    """Return one row per sales kind and valid line, with its ``split``, ``target`` and the features in ``keep``.

    If ``baselines`` is true, lines from the test shops also get their rule-based ``baseline``. If
    ``train_baselines`` is false, it is populated only for their test lines.
    """
    has_baseline = "in_tested_shop" if train_baselines else f"split = '{TEST}'"

    def get_label_exprs(kind: SalesKind) -> dict[str, str]:
        return {
            "usable": _VALID_ROW_FILTERS[kind.name],
            "target": kind.target,
            "based_on": kind.based_on,
            "sales_level": kind.mean_sales,
            **(
                {"baseline": f"if({has_baseline}, {kind.baseline}, NULL)"}
                if baselines
                else {}
            ),
            "manager": _MANAGER_ESTIMATES[kind.name],
        }

    return (
        _backtest_lines(tables, backtest, keep, baselines, train_baselines)
        .selectExpr(
            *dict.fromkeys([*LINE, "split", *keep]),
            _unpivot_by_kind(kinds, get_label_exprs),
        )
        .where("usable")
        .drop("usable")
    )


def with_segments(df: DataFrame) -> DataFrame:
    """Explode each labelled row into one row per ``segment`` it belongs to. Scans ``df`` twice."""
    thresholds = GroupSummary(
        exact_quantiles(df, _SPLIT_KEYS, "sales_level", SEGMENT_QUANTILES), _SPLIT_KEYS
    )
    segments_expr = """array(
        'all',
        if(based_on = 1, 'predecessor', 'no_predecessor'),
        CASE WHEN sales_level > high_cut THEN 'most_sold' WHEN sales_level < low_cut THEN 'least_sold' END
    )"""
    return (
        thresholds.attach(df, "left")
        .selectExpr(*df.columns, f"explode({segments_expr}) AS segment")
        .where("segment IS NOT NULL")
    )


def predictor_errors(df: DataFrame, model_columns: Sequence[str] = ()) -> DataFrame:
    """Compute error metrics for the reference predictors and ``model_columns`` by kind, split, shop and segment.

    The reference predictors are the rule-based baseline, the manager's estimate and ``expected_value``, the mean
    training target per shop and segment. Scans ``df`` three times.
    """
    segmented_df = with_segments(df)
    group_keys = ["kind", SHOP, "segment"]
    means_df = (
        segmented_df.where(F.col("split") == TRAIN)
        .groupBy(*group_keys)
        .agg(F.avg("target").alias("expected_value"))
    )
    return compare_predictors(
        GroupSummary(means_df, group_keys).attach(segmented_df, "left"),
        [*group_keys, "split"],
        ["expected_value", "baseline", "manager", *model_columns],
    )


def modelling_rows(
    spark: SparkSession,
    data_dir: str,
    *,
    backtest: Backtest = DEFAULT_BACKTEST,
    train_baselines: bool = True,
) -> DataFrame:
    """Build the dataset for both sales kinds: valid lines, split by time, with baseline and manager's estimate.

    The manager's after-promotion quantity is averaged over the sell-off weeks to match the target.
    If ``train_baselines`` is false, only test rows get a baseline, which skips predecessor traversal for the rest.
    """
    tables = Tables(spark, data_dir)
    labelled_df = labelled_rows(
        tables, SALES_KINDS, backtest, baselines=True, train_baselines=train_baselines
    )
    return labelled_df.select(
        "kind",
        *LINE,
        "split",
        "target",
        "based_on",
        "sales_level",
        "baseline",
        "manager",
    )


def evaluation_segments(
    spark: SparkSession, data_dir: str, *, backtest: Backtest = DEFAULT_BACKTEST
) -> DataFrame:
    """Assign modelling rows to the report segments: all, with or without predecessor, most and least sold."""
    labelled_df = labelled_rows(Tables(spark, data_dir), SALES_KINDS, backtest)
    segmented_df = with_segments(checkpoint(labelled_df.drop("target", "manager")))
    return segmented_df.select("kind", *LINE, "segment", "split", "sales_level")


def approx_segment_cuts(
    spark: SparkSession, data_dir: str, *, backtest: Backtest = DEFAULT_BACKTEST
) -> DataFrame:
    """Approximate the least-sold and most-sold thresholds without sorting, and count the items in each segment."""
    labelled_df = labelled_rows(Tables(spark, data_dir), SALES_KINDS, backtest)
    sales_df = checkpoint(
        labelled_df.where("sales_level IS NOT NULL").select(*_SPLIT_KEYS, "sales_level")
    )
    thresholds = GroupSummary(
        sales_df.groupBy(*_SPLIT_KEYS).agg(
            *estimated_quantiles("sales_level", SEGMENT_QUANTILES)
        ),
        _SPLIT_KEYS,
    )
    return (
        thresholds.attach(sales_df)
        .groupBy(*_SPLIT_KEYS, *SEGMENT_QUANTILES)
        .agg(
            F.expr("count(*) AS n"),
            F.expr("count_if(sales_level < low_cut) AS n_least"),
            F.expr("count_if(sales_level > high_cut) AS n_most"),
        )
        .select(*_SPLIT_KEYS, "n", *SEGMENT_QUANTILES, "n_least", "n_most")
    )


def reference_predictor_report(
    spark: SparkSession,
    data_dir: str,
    *,
    backtest: Backtest = DEFAULT_BACKTEST,
    path: str | None = None,
) -> DataFrame:
    """Compute and write test metrics by shop and segment for the reference predictors a model must outperform."""
    modelling_df = checkpoint(
        modelling_rows(spark, data_dir, backtest=backtest, train_baselines=False)
    )
    report_df = (
        predictor_errors(modelling_df)
        .where(F.col("split") == TEST)
        .select(
            "kind", SHOP, "segment", "predictor", "n", "mae", "rmse", "mape", "mae_perc"
        )
    )
    return store_partitioned(report_df, path or new_scratch_path(spark, "yardsticks"))


def promotion_training_rows(
    tables: Tables, backtest: Backtest, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the promotion model's training rows with the feature columns in ``keep``."""
    labelled_df = labelled_rows(tables, [PROMOTION], backtest, keep)
    return labelled_df.where(F.col(PLAN) < backtest.first_test_plan)


def input_profile(
    spark: SparkSession, data_dir: str, *, backtest: Backtest = DEFAULT_BACKTEST
) -> DataFrame:
    """Compute summary statistics for each numeric feature in the promotion model's training data."""
    feature_names = PROMOTION_INPUTS.names
    train_df = promotion_training_rows(
        Tables(spark, data_dir), backtest, feature_names
    ).select(*feature_names)
    numeric_features = numeric_columns(train_df)
    return column_profile(
        checkpoint(train_df.select(*numeric_features)), numeric_features
    )


def time_folds(
    spark: SparkSession,
    data_dir: str,
    *,
    folds: int = DEFAULT_FOLDS,
    backtest: Backtest = DEFAULT_BACKTEST,
) -> DataFrame:
    """Split the promotion model's training rows into expanding-window folds for time-series cross-validation."""
    lines_df = checkpoint(
        promotion_training_rows(Tables(spark, data_dir), backtest).select(*LINE)
    )
    return expanding_folds(lines_df, folds).select("fold", *LINE, "position", "role")


def fallback_level_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the usage and MAE of each fallback level of the main sales feature, per shop and plan."""

    def get_error_exprs(kind: SalesKind) -> dict[str, str]:
        return {
            "based_on": kind.based_on,
            "miss": f"abs({kind.mean_sales} - {kind.target})",
        }

    group_keys = ["kind", SHOP, PLAN]
    return (
        training_features(Tables(spark, data_dir))
        .selectExpr(SHOP, PLAN, _unpivot_by_kind(SALES_KINDS, get_error_exprs))
        .groupBy(*group_keys, "based_on")
        .agg(
            F.count("*").alias("n_lines"),
            F.count("miss").alias("n_scored"),
            F.avg("miss").alias("mae"),
        )
        .select(
            *group_keys,
            "based_on",
            "n_lines",
            share_within("n_lines", group_keys).alias("share"),
            "n_scored",
            "mae",
        )
    )


def decay_variant_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each variant of the main sales feature as a forecast, to select a decay rate without fitting models.

    The unweighted, recency-weighted and single-item variants are compared on lines where all are non-null.
    """

    def get_variant_columns(kind: SalesKind) -> dict[str, str]:
        rates = [rate for rate in DECAY_RATES if rate != NO_DECAY]
        decayed_columns = {
            f"decay_{rate}": decayed_name(kind.mean_sales, rate) for rate in rates
        }
        return {
            "plain": kind.mean_sales,
            **decayed_columns,
            "single": kind.single_sales,
        }

    variant_names = list(get_variant_columns(PROMOTION))
    variants_df = (
        training_features(Tables(spark, data_dir))
        .selectExpr(
            SHOP,
            _unpivot_by_kind(
                SALES_KINDS,
                lambda kind: {"target": kind.target, **get_variant_columns(kind)},
            ),
        )
        .where("target > 0")
        .dropna(subset=variant_names)
    )
    report_df = compare_predictors(variants_df, ["kind", SHOP], variant_names)
    return report_df.selectExpr(
        "kind", SHOP, "predictor AS variant", "n", "mae", "rmse"
    )
