"""DuckDB SQL queries for forecast uncertainty monitoring."""

from promotide.plans.features_sql import LINE
from promotide.plans.monitoring_sql import ACTUAL_SALES

_MOMENTS = """(
    SELECT *, list_avg(member_means) AS m, list_var_pop(member_means) + list_avg(member_vars) AS v,
           exp(m + v / 2) AS mean, mean * sqrt(if(v >= 0, exp(v) - 1, NULL)) AS sd,
           2 * 1.644853627 * sd AS width
    FROM (SELECT DISTINCT * FROM model_outputs)
)"""
_FORECASTS_WITH_ACTUALS = (
    f"(FROM {_MOMENTS} JOIN ({ACTUAL_SALES}) USING ({LINE}) WHERE scenario = 'planned')"
)

ENSEMBLE_UNCERTAINTY = f"""
SELECT model_name, scenario, {LINE}, coalesce(list_count(member_means), 0)::INT AS members, m AS log_mean,
       list_var_pop(member_means) AS knowledge_var, list_avg(member_vars) AS data_var,
       sqrt(if(v >= 0, v, NULL)) AS total_sd
FROM {_MOMENTS}
"""

FORECAST_INTERVALS = f"""
SELECT model_name, scenario, {LINE}, exp(log_point) AS wt_point_prediction,
       if(width IS NULL, NULL, greatest(mean - width / 2, 0)) AS wt_lower_bound,
       mean + width / 2 AS wt_upper_bound, width AS wt_confidence_interval,
       CASE WHEN width < 1199.038356 THEN 'good' WHEN width < 2240.164473 THEN 'ok'
            WHEN width IS NOT NULL THEN 'bad' END AS wt_uncertainty_class
FROM {_MOMENTS}
"""

INTERVAL_REPORT = f"""
SELECT model_name, wshop_cd, count(*) AS n,
       100 * avg((target BETWEEN mean - width / 2 AND mean + width / 2)::INT) AS coverage,
       avg(width) AS sharpness, avg(abs(mean - target)) AS mae, sqrt(avg((mean - target) ** 2)) AS rmse,
       quantile_cont(width, 0.33) AS quantile_33, quantile_cont(width, 0.66) AS quantile_66
FROM {_FORECASTS_WITH_ACTUALS}
WHERE v >= 0
GROUP BY ALL
"""

# Compute 2 * F(|z|) - 1 (F is the normal CDF) with the positive-term series for erf; use 1 for |z| > 9.
_CENTRAL_MASS = """if(abs(z) > 9, 1, exp(-z * z / 2)
    * list_sum(list_transform(range(150), lambda k: pow(z * z / 2, k + 0.5) / gamma(k + 1.5))))"""

PROBABILISTIC_SCORES = f"""
SELECT model_name, wshop_cd, count(*) AS n, avg(ln(sd) + ln(2 * pi()) / 2 + z * z / 2) AS nll,
       avg(sd * (abs(z) * {_CENTRAL_MASS} + 2 * exp(-z * z / 2) / sqrt(2 * pi()) - 1 / sqrt(pi()))) AS crps
FROM (SELECT *, (target - mean) / sd AS z FROM {_FORECASTS_WITH_ACTUALS} WHERE v > 1e-12)
GROUP BY model_name, wshop_cd
"""

UNCERTAINTY_CLASS_CALIBRATION = f"""
SELECT model_name, range_plan_cd, wt_uncertainty_class, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY model_name, range_plan_cd) AS share,
       count(*) FILTER (target < wt_lower_bound) AS n_below,
       count(*) FILTER (target > wt_upper_bound) AS n_above,
       100 * avg((target BETWEEN wt_lower_bound AND wt_upper_bound)::INT) AS coverage,
       avg(wt_confidence_interval) AS mean_width, avg(abs(wt_point_prediction - target)) AS mae
FROM ({FORECAST_INTERVALS}) JOIN ({ACTUAL_SALES}) USING ({LINE})
WHERE scenario = 'planned' AND wt_uncertainty_class IS NOT NULL AND wt_point_prediction IS NOT NULL
GROUP BY model_name, range_plan_cd, wt_uncertainty_class
"""
