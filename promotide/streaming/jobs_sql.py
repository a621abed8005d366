"""DuckDB SQL queries for the final results of streaming jobs that have no batch equivalent."""

from promotide.plans.features_sql import LINE
from promotide.plans.monitoring_sql import ACTUAL_SALES
from promotide.plans.sales_sql import USUAL_LINE_PRICES
from promotide.plans.uncertainty_sql import FORECAST_INTERVALS

SALES_AGGREGATES = f"""
SELECT {LINE}, count(*) AS n_rows, max(time_index) AS last_day, avg(order_qty) AS daily_sales,
       avg(order_qty) FILTER (sales_type = 'nl') AS daily_sales_nl, nl_price
FROM shop_sales LEFT JOIN ({USUAL_LINE_PRICES}) USING ({LINE})
WHERE range_plan_cd IS NOT NULL
GROUP BY ALL
"""

INTERVAL_MONITOR = f"""
SELECT model_name, wshop_cd, date_trunc('month', make_timestamp(epoch_us(scored_at)))::DATE AS month,
       count(*) AS n,
       count(*) FILTER (wt_uncertainty_class = 'good') AS n_good,
       count(*) FILTER (wt_uncertainty_class = 'ok') AS n_ok,
       count(*) FILTER (wt_uncertainty_class = 'bad') AS n_bad,
       count(*) FILTER (wt_uncertainty_class IS NULL) AS n_unclassed,
       count(target) FILTER (wt_uncertainty_class IS NOT NULL) AS n_known,
       count(*) FILTER (target BETWEEN wt_lower_bound AND wt_upper_bound) AS n_covered
FROM ({FORECAST_INTERVALS})
JOIN (
    SELECT DISTINCT model_name, scenario, {LINE}, scored_at FROM model_outputs
) USING (model_name, scenario, {LINE})
LEFT JOIN ({ACTUAL_SALES}) USING ({LINE})
WHERE scenario = 'planned'
GROUP BY ALL
"""

PROMO_PROGRESS = f"""
SELECT {LINE}, sum(order_qty)::BIGINT AS units, min(time_index) AS first_day, max(time_index) AS last_day,
       promo_qty, if(promo_qty > 0, sum(order_qty) / promo_qty, NULL) AS sold_share,
       if(promo_qty > 0, min(time_index) FILTER (so_far >= promo_qty), NULL) AS reached_on
FROM (
    SELECT *, sum(order_qty) OVER (PARTITION BY {LINE} ORDER BY time_index) AS so_far
    FROM shop_sales JOIN (SELECT DISTINCT {LINE}, promo_qty FROM plan_items) USING ({LINE})
    WHERE sales_type = 'wt' AND order_qty IS NOT NULL
)
GROUP BY {LINE}, promo_qty
"""
