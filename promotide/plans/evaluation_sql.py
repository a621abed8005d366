"""DuckDB SQL equivalents of the backtest jobs."""

from promotide.plans.baselines_sql import (
    AFTER_PROMO_BASELINE,
    FORECAST_SHOPS,
    PROMO_BASELINE,
)
from promotide.plans.features_sql import LINE, TRAINING_SET

MODELLING_ROWS = f"""
WITH features AS (
    SELECT *, if(range_plan_cd < 2101, 'TRAIN', 'TEST') AS split
    FROM ({TRAINING_SET})
    WHERE range_plan_cd < 2101 OR (range_plan_cd <= 2110 AND wshop_cd IN {FORECAST_SHOPS})
)
SELECT 'wt' AS kind, {LINE}, split, target_wt AS target, wt_avg_based_on AS based_on,
       wt_avg_sum_sales AS sales_level, baseline_wt AS baseline, promo_qty::DOUBLE AS manager
FROM features LEFT JOIN ({PROMO_BASELINE}) USING ({LINE})
WHERE target_wt > 0 AND wt_avg_promo_type IS NOT NULL
UNION ALL
SELECT 'nl', {LINE}, split, target_nl, nl_avg_based_on, nl_avg_weekly_sales, baseline_nl,
       after_promo_qty / nullif(sell_off_horizon - 3, 0)
FROM features LEFT JOIN ({AFTER_PROMO_BASELINE}) USING ({LINE})
WHERE target_nl > 0
"""

# A value is above or below an interpolated quantile if and only if all tied rows rank above or below its position.
EVALUATION_SEGMENTS = f"""
WITH placed AS (
    SELECT *, count(sales_level) OVER (PARTITION BY kind, split) AS n,
           rank() OVER ascending - 1 AS first_place, count(*) OVER ascending - 1 AS last_place
    FROM ({MODELLING_ROWS})
    WINDOW ascending AS (PARTITION BY kind, split ORDER BY sales_level NULLS LAST)
)
SELECT kind, {LINE}, segment, split, sales_level
FROM (
    SELECT *, unnest([
        'all',
        if(based_on = 1, 'predecessor', 'no_predecessor'),
        if(sales_level IS NOT NULL AND first_place > 0.85 * (n - 1), 'most_sold', NULL),
        if(sales_level IS NOT NULL AND last_place < 0.15 * (n - 1), 'least_sold', NULL)
    ]) AS segment
    FROM placed
)
WHERE segment IS NOT NULL
"""

YARDSTICK_ERRORS = f"""
WITH segmented AS (
    SELECT *, avg(target) FILTER (split = 'TRAIN') OVER (PARTITION BY kind, wshop_cd, segment) AS expected_value
    FROM ({MODELLING_ROWS})
    JOIN (SELECT kind, {LINE}, segment FROM ({EVALUATION_SEGMENTS})) USING (kind, {LINE})
)
SELECT kind, wshop_cd, segment, predictor, count(*) AS n, avg(abs(prediction - target)) AS mae,
       sqrt(avg((prediction - target) ** 2)) AS rmse, avg(abs(prediction - target) / target) AS mape,
       avg(abs(prediction - target)) / avg(target) AS mae_perc
FROM segmented UNPIVOT (prediction FOR predictor IN (expected_value, baseline, manager))
WHERE split = 'TEST'
GROUP BY ALL
"""

_PROFILED = """sell_off_horizon, promotion_medium_type, num_promo, promo_date, tv_fg, decay_50_daily_sales,
    store_sales_wt, wt_diff_in_sales_price, decay_50_wt_avg_sum_sales, wt_avg_based_on,
    decay_50_nl_avg_weekly_sales"""

INPUT_PROFILE = f"""
WITH inputs AS (
    SELECT {_PROFILED} FROM ({TRAINING_SET})
    WHERE range_plan_cd < 2101 AND target_wt > 0 AND wt_avg_promo_type IS NOT NULL
    UNION ALL BY NAME SELECT NULL AS tv_fg
)
SELECT feature, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS max
FROM inputs UNPIVOT INCLUDE NULLS (x FOR feature IN ({_PROFILED}))
GROUP BY feature
"""

TIME_FOLDS = f"""
WITH placed AS (
    SELECT {LINE}, row_number() OVER (ORDER BY range_plan_cd, wshop_cd, item_ian) - 1 AS position,
           count(*) OVER () AS n
    FROM ({MODELLING_ROWS}) WHERE kind = 'wt' AND split = 'TRAIN'
)
SELECT fold, {LINE}, position, if(position < n - (4 - fold) * (n // 4), 'fit', 'validate') AS role
FROM (SELECT *, unnest([1, 2, 3]) AS fold FROM placed)
WHERE n >= 4 AND position < n - (3 - fold) * (n // 4)
"""

FALLBACK_LEVEL_USAGE = f"""
WITH features AS ({TRAINING_SET})
SELECT kind, wshop_cd, range_plan_cd, based_on, count(*) AS n_lines,
       count(*) / sum(count(*)) OVER (PARTITION BY kind, wshop_cd, range_plan_cd) AS share,
       count(miss) AS n_scored, avg(abs(miss)) AS mae
FROM (
    SELECT 'wt' AS kind, *, wt_avg_based_on AS based_on, wt_avg_sum_sales - target_wt AS miss FROM features
    UNION ALL
    SELECT 'nl', *, nl_avg_based_on, nl_avg_weekly_sales - target_nl FROM features
)
GROUP BY kind, wshop_cd, range_plan_cd, based_on
"""

DECAY_VARIANT_BACKTEST = f"""
WITH features AS ({TRAINING_SET}),
variants AS (
    SELECT 'wt' AS kind, wshop_cd, target_wt AS target, wt_avg_sum_sales AS plain,
           decay_25_wt_avg_sum_sales AS decay_25, decay_50_wt_avg_sum_sales AS decay_50,
           decay_75_wt_avg_sum_sales AS decay_75, wt_single_sum_sales AS single
    FROM features
    UNION ALL
    SELECT 'nl', wshop_cd, target_nl, nl_avg_weekly_sales, decay_25_nl_avg_weekly_sales,
           decay_50_nl_avg_weekly_sales, decay_75_nl_avg_weekly_sales, nl_single_weekly_sales
    FROM features
)
SELECT kind, wshop_cd, variant, count(*) AS n, avg(abs(forecast - target)) AS mae,
       sqrt(avg((forecast - target) ** 2)) AS rmse
FROM (FROM variants WHERE target > 0 AND plain + decay_25 + decay_50 + decay_75 + single IS NOT NULL)
    UNPIVOT (forecast FOR variant IN (plain, decay_25, decay_50, decay_75, single))
GROUP BY ALL
"""
