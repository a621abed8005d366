"""The request jobs in DuckDB SQL."""

from promotide.plans.base_set_sql import BASE_SET
from promotide.plans.features_sql import LINE, PROMOTION_CODES, targets

_TYPES = {"hhz": 1, "ohz": 2, "eu": 3, "ed": 4, "bm": 5}
_REQUESTS = "(SELECT DISTINCT * FROM forecast_requests)"

REQUEST_PAIRS = """
SELECT DISTINCT request_id, item_ian_used, plan_used, wshop_cd, item_ian,
       if(list_contains(item_ian_used_wt, item_ian_used), 1, 0) AS wt_flag,
       if(list_contains(item_ian_used_nl, item_ian_used), 1, 0) AS nl_flag
FROM (
    SELECT *, unnest(item_ian_used_wt) AS item_ian_used, unnest(range_plan_cd_wt) AS plan_used
    FROM forecast_requests
    UNION ALL
    SELECT *, unnest(item_ian_used_nl), unnest(range_plan_cd_nl) FROM forecast_requests
)
WHERE item_ian_used IS NOT NULL AND plan_used IS NOT NULL
"""


def _matches(partition_clause: str = "") -> str:
    return f"""(
        SELECT request_id, wt_flag, nl_flag, b.*,
               dense_rank() OVER ({partition_clause} ORDER BY range_plan_cd DESC) AS recency
        FROM ({REQUEST_PAIRS}) r
        JOIN ({BASE_SET}) b
            ON b.wshop_cd = r.wshop_cd AND b.item_ian = item_ian_used AND b.range_plan_cd = plan_used
    )"""


def _decayed_mean(column: str, rate: int, condition: str = "true") -> str:
    weight = f"pow({rate} / 100, recency - 1)"
    return f"sum({weight} * {column}) FILTER ({condition}) / sum({weight}) FILTER ({condition})"


def _promo_type_aggregates(promo_type: int) -> dict[str, str]:
    condition = f"wt_promo_type = {promo_type}"
    return {
        "num_promo": f"avg(num_promo) FILTER ({condition})",
        "promo_date": f"min(promo_date) FILTER ({condition})",
        "decay_25_wt_avg_sum_sales": _decayed_mean(
            "sales_wt", 25, f"{condition} AND wt_flag = 1"
        ),
        "decay_50_wt_avg_sum_sales": _decayed_mean(
            "sales_wt", 50, f"{condition} AND wt_flag = 1"
        ),
    }


def _coalesce_by_promo_type(name: str) -> str:
    return f"trunc(coalesce({', '.join(_promo_type_aggregates(number)[name] for number in _TYPES.values())})::FLOAT)"


def _features(matches: str) -> str:
    return f"""
    SELECT request_id, wshop_cd, item_ian, range_plan_cd_predict, tv_fg, sell_off_horizon, wt_avg_based_on,
           nl_avg_based_on, list_position({PROMOTION_CODES}, promotion_medium_type) AS promotion_medium_type,
           price, means.* EXCLUDE (request_id), price - avg_wt_price AS wt_diff_in_sales_price,
           price - decay_75_avg_nl_price AS nl_diff_75_in_sales_price, by_type.* EXCLUDE (request_id)
    FROM {_REQUESTS}
    JOIN (
        SELECT request_id, first(brand_type_cd ORDER BY range_plan_cd DESC, item_ian DESC) AS brand_type_cd,
               list_sort(list_distinct(list(if(wt_flag = 1, item_ian, NULL)))) AS item_ian_used_wt,
               list_sort(list_distinct(list(if(nl_flag = 1, item_ian, NULL)))) AS item_ian_used_nl,
               min(wt_promo_type) AS wt_avg_promo_type,
               avg(daily_sales) AS avg_daily_sales,
               {_decayed_mean("daily_sales", 50)} AS decay_50_daily_sales,
               avg(sales_nl) FILTER (nl_flag = 1) AS avg_weekly_sales_nl,
               {_decayed_mean("sales_nl", 25, "nl_flag = 1")} AS decay_25_nl_avg_weekly_sales,
               {_decayed_mean("sales_nl", 50, "nl_flag = 1")} AS decay_50_nl_avg_weekly_sales,
               {_decayed_mean("sales_nl", 75, "nl_flag = 1")} AS decay_75_nl_avg_weekly_sales,
               avg(daily_sales_nl) FILTER (nl_flag = 1) AS daily_sales_nl,
               {_decayed_mean("nl_price", 75, "nl_flag = 1")} AS decay_75_avg_nl_price,
               avg(store_sales_wt) FILTER (wt_flag = 1) AS store_sales_wt,
               avg(wt_price) FILTER (wt_flag = 1) AS avg_wt_price
        FROM {matches} GROUP BY request_id
    ) means USING (request_id)
    JOIN (
        SELECT request_id,
               {_coalesce_by_promo_type("decay_25_wt_avg_sum_sales")}::BIGINT AS decay_25_wt_avg_sum_sales,
               {_coalesce_by_promo_type("decay_50_wt_avg_sum_sales")}::BIGINT AS decay_50_wt_avg_sum_sales,
               {_coalesce_by_promo_type("num_promo")}::INT AS wt_pred_num_promo,
               {_coalesce_by_promo_type("promo_date")}::INT AS wt_pred_promo_date
        FROM {matches} GROUP BY request_id
    ) by_type USING (request_id)
    """


REQUEST_FEATURES = _features(_matches())

REQUEST_FEATURES_RANKED_PER_REQUEST = _features(_matches("PARTITION BY request_id"))

_PIVOTED = [
    f"{_promo_type_aggregates(number)[name]} AS {name}_{suffix}"
    for name in _promo_type_aggregates(1)
    for suffix, number in _TYPES.items()
]
REQUEST_PROMO_TYPE_PIVOT = (
    f"SELECT request_id, {', '.join(_PIVOTED)} FROM {_matches()} GROUP BY request_id"
)

REQUEST_VALIDATION = f"""
SELECT request_id, CASE
           WHEN NOT EXISTS (FROM shops WHERE client_cd = wshop_cd) THEN 'unknown_shop'
           WHEN len(coalesce(item_ian_used_wt, [])) != len(coalesce(range_plan_cd_wt, []))
               OR len(coalesce(item_ian_used_nl, [])) != len(coalesce(range_plan_cd_nl, []))
               THEN 'unequal_lists'
           WHEN pairs IS NULL THEN 'no_pairs'
           WHEN matched IS NULL THEN 'no_history'
           ELSE 'ok' END AS status,
       coalesce(pairs, 0)::INT AS n_pairs, coalesce(matched, 0)::INT AS n_matched
FROM {_REQUESTS}
LEFT JOIN (SELECT request_id, count(*) AS pairs FROM ({REQUEST_PAIRS}) GROUP BY ALL) USING (request_id)
LEFT JOIN (SELECT request_id, count(*) AS matched FROM {_matches()} GROUP BY ALL) USING (request_id)
"""

_SALES_BY_TYPE = [
    f"{_decayed_mean('target_sales', 50, f'promo_number = {number}')} AS sales_{suffix}"
    for suffix, number in _TYPES.items()
]
DECAYED_SALES_BY_TYPE = f"""
SELECT *, coalesce(sales_hhz, sales_ohz, sales_eu, sales_ed, sales_bm) AS decay_50_sales,
       CASE WHEN sales_hhz IS NOT NULL THEN 1 WHEN sales_ohz IS NOT NULL THEN 2
            WHEN sales_eu IS NOT NULL THEN 3 WHEN sales_ed IS NOT NULL THEN 4
            WHEN sales_bm IS NOT NULL THEN 5 END AS promo_type
FROM (
    SELECT wshop_cd, item_ian, {", ".join(_SALES_BY_TYPE)}
    FROM (
        SELECT *, dense_rank() OVER (ORDER BY range_plan_cd DESC) AS recency
        FROM (
            SELECT DISTINCT {LINE}, list_position({PROMOTION_CODES}, sale_promo_type_cd) AS promo_number
            FROM plan_items
        )
        JOIN {targets("wt")} USING ({LINE})
        WHERE promo_number IS NOT NULL
    )
    GROUP BY wshop_cd, item_ian
)
"""
