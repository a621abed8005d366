"""DuckDB SQL for point forecast monitoring."""

from promotide.plans.baselines_sql import FORECAST_SHOPS, PROMO_BASELINE
from promotide.plans.features_sql import LINE

ACTUAL_SALES = f"""
SELECT DISTINCT {LINE}, target_sales AS target FROM sales_targets WHERE sales_type = 'wt' AND target_sales > 0
"""

_FORECASTS_WITH_ACTUALS = f"""(
    SELECT DISTINCT model_name, {LINE}, target, exp(log_point) AS prediction, exp(log_point) - target AS error
    FROM model_outputs JOIN ({ACTUAL_SALES}) USING ({LINE})
    WHERE scenario = 'planned' AND log_point IS NOT NULL
)"""

MODEL_ERROR_REPORT = f"""
SELECT model_name, wshop_cd, segment, count(*) AS n, avg(abs(error)) AS mae, sqrt(avg(error ** 2)) AS rmse,
       (mae + rmse) / 2 AS blend, avg(abs(error) / target) AS mape,
       mae / avg(target) AS mae_perc, rmse / avg(target) AS rmse_perc
FROM (
    SELECT *, unnest(['all', if(wt_avg_sum_sales IS NULL, 'no_predecessor', 'predecessor')]) AS segment
    FROM {_FORECASTS_WITH_ACTUALS} LEFT JOIN (FROM item_stats WHERE basis = 'pred') USING ({LINE})
)
GROUP BY model_name, wshop_cd, segment
"""

WORST_FORECASTS = f"""
SELECT model_name, wshop_cd,
       row_number() OVER (
           PARTITION BY model_name, wshop_cd ORDER BY abs(error) DESC, item_ian, range_plan_cd
       )::INT AS position,
       item_ian, range_plan_cd, target, prediction, error
FROM {_FORECASTS_WITH_ACTUALS}
QUALIFY position <= 20
"""

RELATIVE_ERRORS = f"""
SELECT {LINE}, target, prediction, baseline_wt AS baseline, error / target AS model_bias,
       (baseline_wt - target) / target AS baseline_bias
FROM {_FORECASTS_WITH_ACTUALS} LEFT JOIN ({PROMO_BASELINE}) USING ({LINE})
WHERE model_name = 'production' AND wshop_cd IN {FORECAST_SHOPS}
"""

FORECAST_VALUE_ADDED = f"""
SELECT wshop_cd, range_plan_cd, count(*) AS n, avg(abs(error)) AS mae_model,
       avg(abs(baseline_wt - target)) AS mae_baseline, avg(abs(promo_qty - target)) AS mae_manager,
       count(*) FILTER (abs(error) < abs(baseline_wt - target)) AS beats_baseline,
       count(*) FILTER (abs(error) < abs(promo_qty - target)) AS beats_manager
FROM {_FORECASTS_WITH_ACTUALS}
JOIN ({PROMO_BASELINE}) USING ({LINE})
JOIN (SELECT DISTINCT {LINE}, promo_qty FROM plan_items WHERE promo_qty IS NOT NULL) USING ({LINE})
WHERE model_name = 'production'
GROUP BY ALL
"""

_TV_PROMO_FORECASTS = f"""(
    SELECT DISTINCT model_name, scenario, {LINE}, exp(log_point) AS forecast
    FROM model_outputs JOIN plan_items USING ({LINE})
    WHERE wshop_cd IN {FORECAST_SHOPS} AND range_plan_cd BETWEEN 2101 AND 2110 AND tv_fg = 1
        AND sale_promo_type_cd = 'HHZ' AND log_point IS NOT NULL
)"""


def _p_value(statistic: str, integrand: str) -> str:
    """Return SQL for an upper-tail p-value using Craig's formula. In ``integrand``, ``s`` is sin(angle) squared."""
    squared_sines = (
        "list_transform(range(200000), lambda i: sin((i + 0.5) * pi() / 400000) ** 2)"
    )
    tail_prob = f"list_avg(list_transform({squared_sines}, lambda s: {integrand})) / 2"
    return f"CASE WHEN {statistic} < 0 THEN 1 - {tail_prob} WHEN {tail_prob} < 1e-12 THEN 0 ELSE {tail_prob} END"


TV_WELCH_TEST = f"""
WITH pairs AS (
    SELECT CASE
               WHEN a.model_name = b.model_name AND b.scenario = 'no_tv' THEN a.model_name || '_tv'
               WHEN a.model_name = 'production' AND b.model_name = 'candidate' AND b.scenario = 'planned'
                   THEN 'production_candidate'
           END AS comparison,
           unnest([wshop_cd, 'ALL']) AS shop, a.forecast AS x, b.forecast AS y
    FROM {_TV_PROMO_FORECASTS} a JOIN {_TV_PROMO_FORECASTS} b USING ({LINE})
    WHERE a.scenario = 'planned' AND a.model_name IN ('production', 'candidate')
),
statistics AS (
    SELECT comparison, shop AS wshop_cd, count(*) AS n, avg(x) AS mean_a, stddev_samp(x) AS sd_a,
           avg(y) AS mean_b, stddev_samp(y) AS sd_b, count(DISTINCT x) > 1 OR count(DISTINCT y) > 1 AS varies,
           if(varies, (mean_a - mean_b) / sqrt((sd_a ** 2 + sd_b ** 2) / n), NULL) AS t,
           if(varies, (n - 1) * (sd_a ** 2 + sd_b ** 2) ** 2 / (sd_a ** 4 + sd_b ** 4), NULL) AS df
    FROM pairs WHERE comparison IS NOT NULL GROUP BY comparison, shop
)
SELECT * EXCLUDE (varies), {_p_value("t", "pow(1 + t * t / (df * s), -df / 2)")} AS p_value FROM statistics
"""

TV_RANK_TEST = f"""
WITH pairs AS (
    SELECT model_name, unnest([wshop_cd, 'ALL']) AS shop, a.forecast AS x, b.forecast AS y
    FROM {_TV_PROMO_FORECASTS} a JOIN {_TV_PROMO_FORECASTS} b USING (model_name, {LINE})
    WHERE a.scenario = 'planned' AND b.scenario = 'no_tv'
),
ranked AS (
    SELECT *, count(*) OVER (PARTITION BY model_name, shop, forecast) AS ties,
           rank() OVER (PARTITION BY model_name, shop ORDER BY forecast) AS least_rank
    FROM pairs UNPIVOT (forecast FOR side IN (x, y))
),
statistics AS (
    SELECT model_name, shop AS wshop_cd, count(*) // 2 AS n,
           sum(least_rank + (ties - 1) / 2) FILTER (side = 'x') - n * (n + 1) / 2 AS u,
           CASE WHEN count(DISTINCT forecast) > 1 THEN (u - n * n / 2 - 0.5)
               / sqrt(n * n / 12 * (2 * n + 1 - sum(ties * ties - 1) / (2 * n * (2 * n - 1)))) END AS z
    FROM ranked GROUP BY model_name, shop
)
SELECT *, {_p_value("z", "exp(-z * z / (2 * s))")} AS p_value FROM statistics
"""
