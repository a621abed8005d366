"""DuckDB SQL reference queries for the rule-based baselines and predecessor lookups."""

from promotide.plans.features_sql import LINE, TRAINING_SET

FORECAST_SHOPS = "('DE', 'CZ', 'PL', 'NL', 'BE')"


def _family_mean(column: str, brand_predicate: str) -> str:
    return f"""(
        SELECT {column} FROM family_stats f
        WHERE f.wshop_cd = p.wshop_cd AND f.range_plan_cd = p.range_plan_cd
            AND f.src_familygrp_cd = p.src_familygrp_cd AND f.brand_sid {brand_predicate}
    )"""


def _family_means(column: str) -> str:
    return f"{_family_mean(column, '= p.brand_sid')}, {_family_mean(column, 'IS NULL')}"


_ITEM_PREDECESSOR_LINKS = (
    "predecessors l WHERE l.wshop_cd = p.wshop_cd AND l.item_ian = p.item_ian"
)

PREDECESSOR_HISTORY = """
SELECT DISTINCT p.wshop_cd, p.item_ian, p.range_plan_cd, predecessor_x, pre_item_ian,
       t.range_plan_cd AS pre_range_plan_cd, promo_sale_start_dt + sum_from_n_days AS known_on, target_sales
FROM plan_items p
JOIN predecessors l ON l.wshop_cd = p.wshop_cd AND l.item_ian = p.item_ian AND predecessor_x IN (1, 2)
JOIN sales_targets t ON t.wshop_cd = p.wshop_cd AND t.item_ian = pre_item_ian AND sales_type = 'wt'
WHERE promo_sale_start_dt + sum_from_n_days <= cutoff_time
"""

_PROMO_BASELINE_ALL_SHOPS = f"""
WITH chosen AS (
    SELECT h.*
    FROM ({PREDECESSOR_HISTORY}) h
    JOIN sales_targets t ON t.wshop_cd = h.wshop_cd AND t.item_ian = pre_item_ian
        AND t.range_plan_cd = pre_range_plan_cd AND sales_type = 'wt'
    WHERE h.target_sales IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY h.wshop_cd, h.item_ian, h.range_plan_cd, predecessor_x
        ORDER BY promo_sale_start_dt DESC, pre_range_plan_cd DESC, pre_item_ian
    ) = 1
)
SELECT * FROM (
    SELECT {LINE}, EXISTS (FROM {_ITEM_PREDECESSOR_LINKS})::INT AS has_predecessors,
           coalesce(one.pre_item_ian, (SELECT min(l.pre_item_ian) FROM {_ITEM_PREDECESSOR_LINKS} AND l.predecessor_x = 1))
               AS pred1_item_ian,
           coalesce(two.pre_item_ian, (SELECT min(l.pre_item_ian) FROM {_ITEM_PREDECESSOR_LINKS} AND l.predecessor_x = 2))
               AS pred2_item_ian,
           coalesce(one.target_sales, two.target_sales, {_family_means("wt_all_sum_sales")}) AS baseline_wt
    FROM (SELECT DISTINCT * FROM plan_items) p
    LEFT JOIN (FROM chosen WHERE predecessor_x = 1) one USING ({LINE})
    LEFT JOIN (FROM chosen WHERE predecessor_x = 2) two USING ({LINE})
)
WHERE baseline_wt IS NOT NULL
"""

_AFTER_PROMO_BASELINE_ALL_SHOPS = f"""
WITH closest AS (
    FROM predecessors WHERE mean_sales IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY wshop_cd, item_ian ORDER BY predecessor_x NULLS LAST, pre_item_ian, mean_sales
    ) = 1
)
SELECT * FROM (
    SELECT {LINE}, (item_ian IN (SELECT item_ian FROM predecessors))::INT AS has_predecessors,
           pre_item_ian AS pred_item_ian,
           coalesce(mean_sales, {_family_means("nl_avg_weekly_sales")}) AS baseline_nl
    FROM (SELECT DISTINCT * FROM plan_items) p
    LEFT JOIN closest USING (wshop_cd, item_ian)
)
WHERE baseline_nl IS NOT NULL
"""

PROMO_BASELINE = (
    f"SELECT * FROM ({_PROMO_BASELINE_ALL_SHOPS}) WHERE wshop_cd IN {FORECAST_SHOPS}"
)

AFTER_PROMO_BASELINE = f"SELECT * FROM ({_AFTER_PROMO_BASELINE_ALL_SHOPS}) WHERE wshop_cd IN {FORECAST_SHOPS}"

TRAINING_SET_WITH_BASELINES = f"""
SELECT features.*, baseline_wt, baseline_nl
FROM ({TRAINING_SET}) features
LEFT JOIN ({_PROMO_BASELINE_ALL_SHOPS}) USING ({LINE})
LEFT JOIN ({_AFTER_PROMO_BASELINE_ALL_SHOPS}) USING ({LINE})
"""

PREDECESSOR_CHAIN_SALES = """
WITH RECURSIVE
links AS (SELECT DISTINCT wshop_cd, item_ian, pre_item_ian FROM predecessors WHERE predecessor_x = 1),
sold AS (
    SELECT wshop_cd, item_ian AS ancestor_ian, max(range_plan_cd) AS ancestor_plan,
           arg_max(target_sales, range_plan_cd) AS target_sales
    FROM sales_targets WHERE sales_type = 'wt' AND target_sales > 0 GROUP BY ALL
),
paths AS (
    SELECT DISTINCT wshop_cd, item_ian, [item_ian] AS visited FROM links
    UNION ALL
    SELECT p.wshop_cd, p.item_ian, list_append(visited, l.pre_item_ian)
    FROM paths p
    JOIN links l ON l.wshop_cd = p.wshop_cd AND l.item_ian = visited[-1]
    LEFT JOIN sold s ON s.wshop_cd = p.wshop_cd AND s.ancestor_ian = visited[-1]
    WHERE NOT list_contains(visited, l.pre_item_ian) AND (len(visited) = 1 OR s.ancestor_ian IS NULL)
),
nearest AS (
    SELECT p.wshop_cd, item_ian, ancestor_ian, (len(visited) - 1)::INT AS hops, ancestor_plan, target_sales
    FROM paths p JOIN sold s ON s.wshop_cd = p.wshop_cd AND ancestor_ian = visited[-1] AND len(visited) > 1
    QUALIFY row_number() OVER (PARTITION BY p.wshop_cd, item_ian ORDER BY hops, ancestor_ian) = 1
)
SELECT * FROM (SELECT DISTINCT wshop_cd, item_ian FROM links) LEFT JOIN nearest USING (wshop_cd, item_ian)
"""
