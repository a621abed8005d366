"""Check that skipping baselines for training rows does not affect reference predictor metrics."""

import pytest
from pyspark.sql import functions as F

from promotide.domain import Backtest
from promotide.plans import evaluation
from promotide.sources.workspace import checkpoint
from tests.support.compare import assert_same_rows


@pytest.mark.parametrize(
    "backtest", [Backtest(), Backtest(2010, 2101, shops=("DE",), pooled=False)]
)
def test_reference_metrics_match_full_computation_with_nulls_and_duplicates(
    spark, messy_dir, backtest
):
    modelling_df = checkpoint(
        evaluation.modelling_rows(spark, messy_dir, backtest=backtest)
    )
    no_train_baselines_df = evaluation.modelling_rows(
        spark, messy_dir, backtest=backtest, train_baselines=False
    )
    assert_same_rows(
        no_train_baselines_df,
        modelling_df.withColumn(
            "baseline", F.expr("if(split = 'TEST', baseline, NULL)")
        ),
    )
    report_df = evaluation.reference_predictor_report(
        spark, messy_dir, backtest=backtest
    )
    assert not report_df.where("predictor = 'baseline'").isEmpty()
    assert_same_rows(
        report_df,
        evaluation.predictor_errors(modelling_df)
        .where("split = 'TEST'")
        .select(*report_df.columns),
    )
