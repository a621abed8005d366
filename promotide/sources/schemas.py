"""Declared schemas and deduplication keys for the input tables."""

from promotide.domain import EMBEDDINGS, LINE, decay_column_names


def _double_columns_ddl(columns: list[str]) -> str:
    return ", ".join(f"{column} double" for column in columns)


# Statistics that the feature store supplies for both items and families.
SHARED_STATISTICS = [
    *decay_column_names(
        "avg_nl_price",
        "daily_sales",
        "daily_sales_nl",
        "nl_avg_weekly_sales",
        "wt_avg_sum_sales",
    ),
    "std_daily_sales",
    "std_daily_sales_nl",
    "trend_daily_sales",
]

SCHEMAS = {
    "shops": "client_id bigint, client_cd string",
    "item_master": f"""
        mdm_item_sid bigint, item_ian bigint, range_plan_cd int, mdm_item_name string,
        src_familygrp_cd string, brand_sid bigint, brand_type_cd string, item_class_cd string,
        orderable_client_ids array<bigint>, {_double_columns_ddl(EMBEDDINGS)}""",
    "plan_items": """
        item_ian bigint, wshop_cd string, range_plan_cd int, mdm_item_sid bigint, mdm_item_name string,
        src_familygrp_cd string, brand_sid bigint, brand_type_cd string, sale_promo_type_cd string,
        tv_fg int, sell_off_horizon int, wt_price double, promo_qty int, after_promo_qty int,
        var_cost double, fix_cost double, num_promo int, promo_date int, cutoff_time date,
        sell_off_period_end date""",
    "sales_targets": """
        item_ian bigint, wshop_cd string, range_plan_cd int, sales_type string, target_sales double,
        promo_sale_start_dt date, sum_from_n_days int""",
    "predecessors": """
        item_ian bigint, wshop_cd string, pre_item_ian bigint, predecessor_x int, mean_sales double""",
    "shop_sales": """
        item_ian bigint, wshop_cd string, range_plan_cd int, time_index date, sales_type string,
        order_qty int, continuous_sales_price double, loaded_at timestamp""",
    "store_item_sales": "mdm_item_sid bigint, client_id bigint, store_no bigint, d7_qty_sales_sum double",
    "item_stats": f"""
        item_ian bigint, wshop_cd string, range_plan_cd int, basis string, wt_avg_promo_type string,
        {_double_columns_ddl(SHARED_STATISTICS)}, store_sales_wt double, {_double_columns_ddl(decay_column_names("avg_wt_price"))},
        wt_single_sum_sales double, nl_single_weekly_sales double, num_promo double,
        num_promo_all double, promo_date int, wt_single_promo_type string, wt_single_item_ian bigint,
        nl_single_item_ian bigint, wt_items_used int, nl_items_used int""",
    "family_stats": f"""
        src_familygrp_cd string, brand_sid bigint, wshop_cd string, range_plan_cd int,
        wt_avg_promo_type string, {_double_columns_ddl(SHARED_STATISTICS)}, store_sales_wt double,
        wt_all_sum_sales double""",
    "forecast_requests": """
        request_id bigint, requested_at timestamp, wshop_cd string, item_ian bigint,
        range_plan_cd_predict int, item_ian_used_wt array<bigint>, range_plan_cd_wt array<double>,
        item_ian_used_nl array<bigint>, range_plan_cd_nl array<double>, tv_fg int,
        promotion_medium_type string, sell_off_horizon int, wt_avg_based_on int, nl_avg_based_on int,
        price double""",
    "model_outputs": """
        item_ian bigint, wshop_cd string, range_plan_cd int, model_name string, scenario string,
        scored_at timestamp, log_point double, member_means array<double>, member_vars array<double>""",
    "run_logs": """
        entry_id bigint, run_id bigint, logged_at timestamp, run_name string,
        tags struct<wshop_cd: string, tuned: string, log_transform_target: string,
                    fitted_on_all_data: string, filtered: string>,
        metrics_json string""",
}

# Rows with the same key in these tables are exact duplicates, so deduplication can keep any one of them.
DEDUP_KEYS = {
    "plan_items": LINE,
    "sales_targets": [*LINE, "sales_type"],
    "forecast_requests": ["request_id"],
    "model_outputs": ["model_name", "scenario", *LINE],
    "run_logs": ["entry_id"],
}
