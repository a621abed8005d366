"""Tests for learners, model explanations and the model store, using synthetic data with a known target function."""

import math
from dataclasses import replace
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F

from promotide.domain import PROMOTION
from promotide.models import linear, what_if
from promotide.models.boosting import BoostedTrees, TreeEnsemble
from promotide.models.forecaster import Forecaster, ModelSpec
from promotide.models.inputs import Encoder, Inputs
from promotide.models.linear import Design, HuberRegression, compare_input_sets
from promotide.models.shapley import with_contributions
from promotide.models.store import ModelStore
from promotide.sources.workspace import checkpoint, get_shared_dir
from tests.support.compare import assert_same_rows, index_by_key, values

INPUTS = Inputs(categorical=("medium",), numeric=("past", "price", "constant"))
SPEC = ModelSpec(
    "toy",
    PROMOTION,
    INPUTS,
    BoostedTrees(iterations=16, depth=3, learning_rate=0.3, column_share=0.75),
)


def make_synthetic_training_df(spark, num_rows, seed):
    """Generate rows with a past-sales main effect, a TV-price interaction and more noise where past sales are null."""
    rng = np.random.default_rng(seed)
    past_sales = np.where(
        rng.random(num_rows) < 0.2, np.nan, rng.lognormal(4, 1, num_rows)
    )
    medium = rng.choice(["tv", "print", None], num_rows)
    price = rng.random(num_rows)
    signal = np.nan_to_num(np.log(past_sales), nan=6) + (medium == "tv") * (price < 0.5)
    sales = np.exp(signal + rng.normal(0, np.where(np.isnan(past_sales), 0.6, 0.15)))
    keys = {
        "wshop_cd": "DE",
        "item_ian": np.arange(num_rows),
        "range_plan_cd": 2001 + seed,
    }
    pdf = pd.DataFrame(
        {
            **keys,
            "medium": medium,
            "past": past_sales,
            "price": price,
            "constant": 1,
            "target": sales,
        }
    )
    return checkpoint(spark.createDataFrame(pdf).replace(math.nan, None))


@pytest.fixture(scope="module")
def train(spark):
    return make_synthetic_training_df(spark, 3500, seed=0)


@pytest.fixture(scope="module")
def held_out(spark):
    return make_synthetic_training_df(spark, 1000, seed=1)


@pytest.fixture(scope="module")
def model(train):
    return Forecaster.fit(train, SPEC, uncertainty=True)


def log_rmse(model, df):
    return (
        model.with_output(df)
        .selectExpr("sqrt(avg(pow(output - ln(target), 2)))")
        .first()[0]
    )


def test_boosting_rmse_is_near_noise_floor(model, held_out):
    assert model.point_model.trees.treeWeights == [1] + [0.15] * 15
    assert log_rmse(model, held_out) < 1.35 * math.sqrt(0.2 * 0.6**2 + 0.8 * 0.15**2)


def test_boosting_scales_residual_updates_by_learning_rate(train):
    column_exprs = {
        "past": "item_ian % 2",
        "price": "item_ian div 2 % 2",
        "target": "exp(8 * past + 2 * price)",
    }
    for name, expr in column_exprs.items():
        train = train.withColumn(name, F.expr(expr))
    stumps = Forecaster.fit(
        train, SPEC.with_settings(iterations=3, depth=1, column_share=1)
    )
    # The first stump fully fits the larger effect; each later stump removes 30% of the smaller effect's residual.
    assert log_rmse(stumps, train) == pytest.approx(0.7**2)


def test_fit_is_independent_of_row_order_and_parallelism(
    model, train, held_out, monkeypatch
):
    monkeypatch.setattr(SparkContext, "defaultParallelism", 1)
    refitted_model = Forecaster.fit(train.repartition(5, "price"), SPEC)
    assert_same_rows(
        refitted_model.with_prediction(held_out), model.with_prediction(held_out)
    )


def test_uncertainty_is_calibrated_and_higher_for_noisy_rows(model, held_out):
    pdf = model.with_interval(held_out).toPandas()
    covered = (np.log(pdf["target"]) - pdf["output_mean"]).abs() <= 1.644854 * np.sqrt(
        pdf["total_var"]
    )
    assert set(pdf["members"]) == {15}
    assert 0.85 < covered.mean() < 0.99
    assert (
        pdf.loc[pdf["past"].isna(), "data_var"].mean()
        > 3 * pdf.loc[pdf["past"].notna(), "data_var"].median()
    )


def test_forecast_handles_nulls_unseen_categories_and_extra_columns(spark, model):
    df = spark.createDataFrame(
        [("mine", None, math.nan, None, None), ("mine", 7, -1e9, 1e300, "radio")],
        "width string, constant int, price double, past double, medium string",
    )
    forecasts = model.forecast(df, cuts=(0, 1e9)).collect()
    assert len(forecasts) == 2
    for row in forecasts:
        assert (row.width, row.wt_uncertainty_class) == ("mine", "ok")
        assert 0 < row.wt_point_prediction < 1e5
        assert 0 <= row.wt_lower_bound < row.wt_upper_bound < 1e5
    with pytest.raises(ValueError, match="lack the model inputs: medium, price"):
        model.forecast(df.drop("price", "medium"))


def test_streaming_forecast_matches_batch(spark, tmp_path, model, held_out):
    held_out.write.parquet(f"{tmp_path}/in")
    scored_df = model.forecast(
        spark.readStream.schema(held_out.schema).parquet(f"{tmp_path}/in")
    )
    writer = scored_df.writeStream.option(
        "checkpointLocation", f"{tmp_path}/state"
    ).trigger(availableNow=True)
    writer.start(f"{tmp_path}/out").awaitTermination()
    assert_same_rows(spark.read.parquet(f"{tmp_path}/out"), model.forecast(held_out))


def test_model_store_saves_loads_and_releases_versions(
    spark, tmp_path, model, held_out
):
    store = ModelStore(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError, match="No model 'toy'"):
        store.load("toy")
    assert store.save(model) == 1
    (tmp_path / "models" / "toy" / "2").mkdir()
    assert store.save(replace(model, ensemble=None)) == 3
    assert store.versions("toy") == [1, 3]

    loaded_model = store.load("toy", version=1)
    assert loaded_model.spec == SPEC
    assert_same_rows(loaded_model.forecast(held_out), model.forecast(held_out))
    with pytest.raises(ValueError, match="without an uncertainty model"):
        store.load("toy").forecast(held_out)

    with pytest.raises(FileNotFoundError, match="is released"):
        store.load_released("toy")
    with pytest.raises(FileNotFoundError, match="No version 2"):
        store.release("toy", 2)
    for version in (3, 1):
        store.release("toy", version)
    assert store.save(model) == 4
    assert ModelStore(spark, str(tmp_path)).released_version("toy") == 1


def test_fit_handles_single_row(train, held_out):
    df = train.where("item_ian = 0")
    forecast = Forecaster.fit(df, SPEC, uncertainty=True).forecast(held_out).first()
    assert (forecast.wt_point_prediction, forecast.wt_upper_bound) == pytest.approx(
        [df.first().target] * 2, rel=1e-4
    )


def test_intervals_are_symmetric_without_log_target(train, held_out):
    raw_target_model = Forecaster.fit(
        train, replace(SPEC, log_target=False), uncertainty=True
    )
    pdf = raw_target_model.with_interval(
        raw_target_model.with_prediction(held_out)
    ).toPandas()
    assert pdf["prediction"].mean() == pytest.approx(pdf["target"].mean(), rel=0.1)
    assert np.allclose(pdf["width"], 2 * 1.644853627 * np.sqrt(pdf["total_var"]))


def test_encoder_assigns_distinct_codes_to_single_row_categories(train):
    shop_sql = "CASE item_ian WHEN 0 THEN NULL WHEN 1 THEN '' ELSE string(item_ian) END"
    df = train.where("item_ian < 40").withColumns(
        {"wshop_cd": F.expr(shop_sql), "target": F.expr("1 + item_ian % 2")}
    )
    spec = replace(
        SPEC.with_settings(iterations=1, depth=1, min_leaf_rows=1),
        inputs=Inputs(("wshop_cd",), ()),
    )
    stump = Forecaster.fit(df, spec, uncertainty=True)
    assert values(df.select(stump.encoder.codes()[0])) == [
        (code,) for code in range(40)
    ]
    assert log_rmse(stump, df) == pytest.approx(0, abs=1e-9)


def test_huber_regression_minimises_loss_and_is_robust_to_outliers(
    spark, tmp_path, train, held_out
):
    noisy_df = train.withColumn(
        "target", F.expr("if(item_ian % 10 = 0, target * 1e6, target)")
    )
    robust, squared = (
        Forecaster.fit(noisy_df, replace(SPEC, learner=HuberRegression(delta)))
        for delta in (1.0, 20.0)
    )
    assert log_rmse(robust, held_out) < 0.5 < 1.3 < log_rmse(squared, held_out)
    gradient_df = robust.with_output(noisy_df).selectExpr(
        "avg(greatest(-1, least(1, ln(target) - output)))"
    )
    assert gradient_df.first()[0] == pytest.approx(0, abs=1e-4)
    store = ModelStore(spark, str(tmp_path))
    assert store.load("toy", store.save(robust)) == robust


@pytest.mark.parametrize("products_per_pass", [300, 1_000_000])
def test_batched_huber_fits_match_separate_irls_fits(
    train, monkeypatch, products_per_pass
):
    monkeypatch.setattr(linear, "_PRODUCTS_PER_PASS", products_per_pass)
    # Inject synthetic outliers.
    noisy_df = train.withColumn(
        "target", F.expr("if(item_ian % 10 = 0, target * 1e3, target)")
    )
    encoder = Encoder.fit(train, INPUTS)
    learners = [HuberRegression(delta) for delta in (1.0, 50.0, 4.0)]
    models = linear.fit_huber_models(learners, noisy_df, encoder, SPEC.label())
    pdf = noisy_df.select(Design(encoder).terms.alias("terms"), "target").toPandas()
    x = np.stack(pdf["terms"])
    y = np.log(pdf["target"].to_numpy())
    penalty = np.diag([0] + [1] * (x.shape[1] - 1))
    for learner, fitted in zip(learners, models, strict=True):
        previous = np.inf
        expected = np.linalg.solve(x.T @ x + penalty, x.T @ y)
        while np.abs(expected - previous).max() >= learner.tolerance:
            weighted_xt = (
                x.T
                * learner.delta
                / np.maximum(np.abs(y - x @ expected), learner.delta)
            )
            previous = expected
            expected = np.linalg.solve(weighted_xt @ x + penalty, weighted_xt @ y)
        assert fitted.coefficients == pytest.approx(expected, abs=1e-8)


def test_input_set_errors_match_separate_ridge_fits(train, held_out):
    encoder = Encoder.fit(train, INPUTS)
    input_sets = [["past"], ["medium", "price"], INPUTS.names]
    errors = values(compare_input_sets(train, held_out, encoder, input_sets))
    design = Design(encoder)
    train_pdf, test_pdf = (
        df.select(design.terms.alias("terms"), "target").toPandas()
        for df in (train, held_out)
    )
    for feature_names, (_, mae, rmse) in zip(input_sets, errors, strict=True):
        term_mask = [
            feature is None or feature in feature_names for feature in design.owners
        ]
        x = np.stack(train_pdf["terms"])[:, term_mask]
        y = np.log(train_pdf["target"])
        penalty = np.eye(x.shape[1])[1:]
        coefficients = np.linalg.lstsq(
            np.vstack([x, penalty]), np.append(y, np.zeros(len(penalty)))
        )[0]
        residuals = (
            np.exp(np.stack(test_pdf["terms"])[:, term_mask] @ coefficients)
            - test_pdf["target"]
        )
        assert (mae, rmse) == pytest.approx(
            (residuals.abs().mean(), math.sqrt((residuals**2).mean()))
        )


def test_contributions_match_brute_force_shapley_values(spark, model, train, held_out):
    feature_names = INPUTS.names
    background_df = train.where("item_ian < 60")
    sample_df = held_out.where("item_ian < 8").withColumn(
        "medium", F.expr("if(item_ian < 3, 'unseen', medium)")
    )
    coalitions = [
        frozenset(members)
        for size in range(5)
        for members in combinations(feature_names, size)
    ]
    background_pdf = background_df.toPandas()
    hybrid_pdfs = [
        background_pdf.assign(
            line=row["item_ian"],
            coalition=index,
            **{name: row[name] for name in coalition},
        )
        for row in sample_df.toPandas().to_dict("records")
        for index, coalition in enumerate(coalitions)
    ]
    payoff = (
        model.with_output(spark.createDataFrame(pd.concat(hybrid_pdfs)))
        .groupBy("line", "coalition")
        .avg("output")
    )
    payoff = {
        (item_id, coalitions[index]): mean for item_id, index, mean in payoff.collect()
    }

    contributions_df = with_contributions(model, sample_df, background_df)
    for item_id, contributions in values(contributions_df, "item_ian", "contributions"):
        expected = [
            sum(
                (payoff[item_id, coalition | {name}] - payoff[item_id, coalition])
                / (4 * math.comb(3, len(coalition)))
                for coalition in coalitions
                if name not in coalition
            )
            for name in feature_names
        ]
        assert contributions == pytest.approx(expected, abs=1e-9)
        assert contributions[feature_names.index("constant")] == 0


def test_permutation_importance_ranks_informative_features_first(model, held_out):
    importance = index_by_key(
        what_if.permutation_importance(model, held_out, seed=1), "feature"
    )
    assert importance["past"].base_loss == pytest.approx(log_rmse(model, held_out))
    assert (
        importance["past"].loss_change
        > importance["price"].loss_change
        > importance["constant"].loss_change
        == 0
    )
    assert {row.n_test for row in importance.values()} == {1000}


def test_interaction_strength_ranks_true_interaction_first(model, held_out):
    pairs = index_by_key(
        what_if.interaction_strength(model, held_out, seed=1), "feature_a", "feature_b"
    )
    assert len(pairs) == 6
    assert max(pairs, key=lambda pair: pairs[pair].strength) == ("medium", "price")
    assert pairs["past", "constant"].strength == 0


def test_response_bins_match_direct_computation(model, train):
    response = index_by_key(
        what_if.response_by_bin(model, train, "past", bins=4), "bin"
    )
    pdf = model.with_output(train).toPandas()
    pdf["bin"] = (
        4 * (pdf["past"].rank(method="min") - 1) // pdf["past"].count()
    ).fillna(-1)
    assert response.keys() == {-1, 0, 1, 2, 3}
    assert response[-1][2:5] == (None, None, None)
    for bin_id, group in pdf.groupby("bin"):
        row = response[bin_id]
        rescored_df = model.with_output(
            train.withColumn("past", F.lit(row.mean_x).cast("double"))
        )
        means = [
            np.log(group["target"]).mean(),
            group["output"].mean(),
            rescored_df.agg(F.avg("output")).first()[0],
        ]
        assert (row.n, *row[-3:]) == pytest.approx((len(group), *np.exp(means)))


@pytest.mark.parametrize("depth", [0, 3, 8, 9])
def test_rescoring_matches_tree_outputs(spark, train, held_out, depth):
    # Integer training prices put the split thresholds at half-integers, which the scored rows then hit exactly.
    spec = SPEC.with_settings(iterations=3, depth=depth, min_leaf_rows=1)
    model = Forecaster.fit(train.withColumn("price", F.expr("round(10 * price)")), spec)
    overrides = {
        "price": F.expr("round(20 * price) / 2"),
        "medium": F.expr("if(item_ian % 7 = 0, 'unseen', medium)"),
        "past": F.expr(
            "CASE item_ian % 9 WHEN 0 THEN double('inf') WHEN 1 THEN double('nan') ELSE past END"
        ),
    }
    pdf = (
        model.for_rescoring(spark)
        .with_output(model.with_output(held_out.withColumns(overrides)), "again")
        .toPandas()
    )
    assert np.allclose(pdf["again"], pdf["output"], rtol=0, atol=1e-12)


def test_permutation_importance_avoids_row_wise_tree_traversal(
    model, held_out, monkeypatch
):
    monkeypatch.delattr(TreeEnsemble, "with_output")
    assert len(what_if.permutation_importance(model, held_out, seed=1).collect()) == 4


def test_response_by_bin_avoids_row_wise_tree_traversal(model, train, monkeypatch):
    monkeypatch.delattr(TreeEnsemble, "with_output")
    assert len(what_if.response_by_bin(model, train, "past", bins=4).collect()) == 5


def test_interaction_strength_matches_tree_scoring_without_exploding_swaps(
    model, held_out, monkeypatch
):
    with monkeypatch.context() as patch:
        patch.setattr(Forecaster, "for_rescoring", lambda self, spark: self)
        expected_df = what_if.interaction_strength(model, held_out, seed=1)
    monkeypatch.delattr(what_if, "_score_with_swaps")
    assert_same_rows(what_if.interaction_strength(model, held_out, seed=1), expected_df)
