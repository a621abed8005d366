"""Model-agnostic checks for forecast accuracy and validity."""

import math

import numpy as np


def log_error_ratio(forecasts_pdf, prediction_column, train_mask, eval_mask):
    """Return the model's log-scale RMSE divided by that of a baseline predicting the training mean."""
    log_target = np.log(forecasts_pdf["target"])
    model_errors = (log_target - np.log(forecasts_pdf[prediction_column]))[eval_mask]
    baseline_errors = (log_target - log_target[train_mask].mean())[eval_mask]
    return math.sqrt((model_errors**2).mean() / (baseline_errors**2).mean())


def assert_valid_forecasts(forecasts_pdf, sales_type):
    lower, upper, width = (
        forecasts_pdf[f"{sales_type}_{name}"]
        for name in ("lower_bound", "upper_bound", "confidence_interval")
    )
    assert (
        forecasts_pdf[f"{sales_type}_point_prediction"]
        .between(0, 1e7, inclusive="neither")
        .all()
    )
    assert ((lower >= 0) & (lower < upper)).all()
    assert np.allclose(np.maximum(upper - width, 0), lower)
    expected_classes = np.select(
        [width < 1199.038356, width < 2240.164473], ["good", "ok"], "bad"
    )
    assert (forecasts_pdf[f"{sales_type}_uncertainty_class"] == expected_classes).all()
