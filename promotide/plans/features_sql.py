"""DuckDB SQL for the spines and feature sets. Fallbacks aggregate over one row per line and level."""

from promotide.plans.sales_sql import MODAL_AFTER_PROMO_PRICE

LINE = "wshop_cd, item_ian, range_plan_cd"
EMBEDDINGS = "item_name_embeddings_0, item_name_embeddings_1, item_name_embeddings_2"
PROMOTION_CODES = "['HHZ', 'OHZ', 'EU', 'ED', 'BM']"

_DECAYS = {"": "", "_25": "decay_25_", "_50": "decay_50_", "_75": "decay_75_"}
_MEANS = "avg_wt_price avg_nl_price daily_sales daily_sales_nl nl_avg_weekly_sales wt_avg_sum_sales".split()
_MEASURES = [
    *(prefix + mean for mean in _MEANS for prefix in _DECAYS.values()),
    "std_daily_sales",
    "std_daily_sales_nl",
    "trend_daily_sales",
    "nl_single_weekly_sales",
    "wt_single_sum_sales",
    "store_sales_wt",
]
_GAPS = {
    f"{kind}_diff{infix}_in_sales_price": f"{kind}_price - {prefix}avg_{kind}_price"
    for kind in ("wt", "nl")
    for infix, prefix in _DECAYS.items()
}
_GAP_COLUMNS = ", ".join(f"{gap} AS {name}" for name, gap in _GAPS.items())
_LINE_ATTRIBUTES = """brand_type_cd, tv_fg, promotion_medium_type, sell_off_horizon, promo_qty, after_promo_qty,
    wt_price, nl_price, target_wt, target_nl"""


def targets(sales_type: str) -> str:
    """Return a subquery with each line's deduplicated target row for ``sales_type``."""
    return f"(SELECT DISTINCT * FROM sales_targets WHERE sales_type = '{sales_type}')"


def _expand_levels(spine: str) -> str:
    """Return a subquery that expands each spine row into four, adding ``level`` and that level's statistics."""
    item_template = f"""
        SELECT s.*, {{level}} AS level, i.* EXCLUDE ({LINE}, basis)
        FROM spine s LEFT JOIN item_stats i ON i.wshop_cd = s.wshop_cd AND i.item_ian = s.item_ian
            AND i.range_plan_cd = s.range_plan_cd AND i.basis = '{{basis}}'"""
    family_template = """
        SELECT s.*, {level} AS level, f.* EXCLUDE (wshop_cd, range_plan_cd, src_familygrp_cd, brand_sid),
               f.wt_avg_sum_sales AS wt_single_sum_sales, f.nl_avg_weekly_sales AS nl_single_weekly_sales,
               f.wt_avg_promo_type AS wt_single_promo_type
        FROM spine s LEFT JOIN family_stats f ON f.wshop_cd = s.wshop_cd AND f.range_plan_cd = s.range_plan_cd
            AND f.src_familygrp_cd = s.src_familygrp_cd AND f.brand_sid {brand}"""
    return f"""(
        WITH spine AS ({spine})
        {item_template.format(level=1, basis="pred")}
        UNION ALL BY NAME {item_template.format(level=2, basis="sim")}
        UNION ALL BY NAME {family_template.format(level=3, brand="= s.brand_sid")}
        UNION ALL BY NAME {family_template.format(level=4, brand="IS NULL")}
    )"""


def _first_by_level(column: str, condition: str | None = None) -> str:
    return f"first({column} ORDER BY level) FILTER ({condition or f'{column} IS NOT NULL'})"


_FALLBACKS = f"""
    {", ".join(f"{_first_by_level(name)} AS {name}" for name in _MEASURES)},
    trunc({_first_by_level("num_promo")})::INT AS num_promo,
    trunc({_first_by_level("num_promo_all")})::INT AS num_promo_all,
    {_first_by_level("promo_date")} AS promo_date,
    coalesce(min(level) FILTER (wt_avg_sum_sales IS NOT NULL), 0) AS wt_avg_based_on,
    coalesce(min(level) FILTER (wt_single_sum_sales IS NOT NULL), 0) AS wt_single_based_on,
    coalesce(min(level) FILTER (nl_avg_weekly_sales IS NOT NULL), 0) AS nl_avg_based_on,
    coalesce(min(level) FILTER (nl_single_weekly_sales IS NOT NULL), 0) AS nl_single_based_on,
    {_first_by_level("wt_items_used", "wt_avg_sum_sales IS NOT NULL")} AS wt_items_used,
    {_first_by_level("nl_items_used", "nl_avg_weekly_sales IS NOT NULL")} AS nl_items_used,
    {_first_by_level("avg_wt_price", "avg_wt_price IS NOT NULL AND level <= 2")} AS wt_avg_wt_price_in_items_used,
    {_first_by_level("avg_nl_price", "avg_nl_price IS NOT NULL AND level <= 2")} AS nl_avg_sales_price_in_items_used,
    {_first_by_level("wt_single_item_ian")} AS wt_single_item_ian,
    {_first_by_level("nl_single_item_ian")} AS nl_single_item_ian,
    list_position({PROMOTION_CODES}, {_first_by_level("wt_single_promo_type")})::VARCHAR AS wt_single_promo_type,
    list_position({PROMOTION_CODES}, {_first_by_level("wt_avg_promo_type")})::VARCHAR AS wt_avg_promo_type"""

_LEVEL_STATISTICS = f"""{", ".join(_MEASURES)}, num_promo, num_promo_all, promo_date,
    list_position({PROMOTION_CODES}, wt_avg_promo_type) AS wt_avg_promo_type"""

TRAINING_SPINE = f"""
SELECT {LINE}, client_id, mdm_item_sid, src_familygrp_cd, brand_sid,
       if(brand_type_cd = 'EM', '1', '0') AS brand_type_cd,
       list_position({PROMOTION_CODES}, sale_promo_type_cd) AS promotion_medium_type,
       tv_fg, sell_off_horizon, wt_price, nl_price, promo_qty, after_promo_qty,
       wt.target_sales AS target_wt, nl.target_sales AS target_nl
FROM (SELECT DISTINCT * FROM plan_items)
JOIN shops ON client_cd = wshop_cd
JOIN ({MODAL_AFTER_PROMO_PRICE}) USING (wshop_cd, item_ian)
LEFT JOIN {targets("wt")} wt USING ({LINE})
LEFT JOIN {targets("nl")} nl USING ({LINE})
WHERE list_contains({PROMOTION_CODES}, sale_promo_type_cd) AND (wt.target_sales > 0 OR nl.target_sales > 0)
"""

TRAINING_EXCLUSIONS = f"""
SELECT wshop_cd, range_plan_cd, outcome, count(*) AS n_lines
FROM (
    SELECT wshop_cd, range_plan_cd, CASE
        WHEN wshop_cd NOT IN (SELECT client_cd FROM shops) THEN 'unknown_shop'
        WHEN list_position({PROMOTION_CODES}, sale_promo_type_cd) IS NULL THEN 'unknown_promo'
        WHEN NOT EXISTS (
            FROM sales_targets t
            WHERE t.wshop_cd = p.wshop_cd AND t.item_ian = p.item_ian AND t.range_plan_cd = p.range_plan_cd
                AND sales_type IN ('wt', 'nl') AND target_sales > 0
        ) THEN 'no_target'
        WHEN NOT EXISTS (
            FROM shop_sales s WHERE s.wshop_cd = p.wshop_cd AND s.item_ian = p.item_ian AND sales_type = 'nl'
        ) THEN 'no_after_promo_sales'
        ELSE 'kept' END AS outcome
    FROM (SELECT DISTINCT * FROM plan_items) p
)
GROUP BY ALL
"""

PREDICT_SPINE = """
SELECT right(client_cd, 2) AS wshop_cd, item_ian, range_plan_cd, mdm_item_sid,
       if(brand_type_cd = 'EM', '1', '0') AS brand_type_cd, src_familygrp_cd, brand_sid,
       src_familygrp_cd || '_' || brand_sid AS brand_famgrp
FROM item_master JOIN shops ON list_contains(orderable_client_ids, client_id)
WHERE range_plan_cd = 2307 AND brand_sid IS NOT NULL
    AND client_cd IN ('WSDE', 'WSNL', 'WSCZ', 'WSPL', 'WSBE', 'WSSK')
"""


def _with_embeddings(spine: str) -> str:
    embeddings_sql = f"(SELECT mdm_item_sid, {EMBEDDINGS} FROM item_master)"
    return f"SELECT * FROM ({spine}) LEFT JOIN {embeddings_sql} USING (mdm_item_sid)"


TRAINING_SET = f"""
SELECT *, {_GAP_COLUMNS}
FROM (
    SELECT {LINE}, {_LINE_ATTRIBUTES}, {EMBEDDINGS}, {_FALLBACKS}
    FROM {_expand_levels(_with_embeddings(TRAINING_SPINE))}
    GROUP BY ALL
)
"""

TRAINING_SET_BY_LEVEL = f"""
SELECT {LINE}, level AS wt_avg_based_on, level AS nl_avg_based_on, {_LINE_ATTRIBUTES}, {_GAP_COLUMNS},
       {EMBEDDINGS}, {_LEVEL_STATISTICS}
FROM {_expand_levels(_with_embeddings(TRAINING_SPINE))}
"""

PRICE_GAPS_BY_LEVEL = f"""
SELECT {LINE}, {", ".join(f"list({gap} ORDER BY level) AS {name}" for name, gap in _GAPS.items())}
FROM {_expand_levels(TRAINING_SPINE)}
GROUP BY ALL
"""

PREDICT_SET = f"""
SELECT {LINE}, mdm_item_sid, brand_type_cd, {EMBEDDINGS}, {_FALLBACKS}
FROM {_expand_levels(_with_embeddings(PREDICT_SPINE))}
GROUP BY ALL
"""

PREDICT_SET_BY_LEVEL = f"""
SELECT {LINE}, mdm_item_sid, level AS wt_avg_based_on, level AS nl_avg_based_on, brand_type_cd,
       {EMBEDDINGS}, {_LEVEL_STATISTICS}
FROM {_expand_levels(_with_embeddings(PREDICT_SPINE))}
"""

LINES_TO_PREDICT = f"""
SELECT DISTINCT {LINE}, client_id, p.mdm_item_sid, m.mdm_item_name, p.src_familygrp_cd, p.brand_sid,
       if(p.brand_type_cd = 'EM', '1', '0') AS brand_type_cd,
       list_position({PROMOTION_CODES}, sale_promo_type_cd) AS promotion_medium_type,
       tv_fg, sell_off_horizon, wt_price AS sales_price, promo_qty, after_promo_qty, sell_off_period_end
FROM plan_items p
JOIN item_master m USING (item_ian, range_plan_cd)
JOIN shops ON client_cd = wshop_cd
WHERE range_plan_cd = 2307
"""
