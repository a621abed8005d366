"""Tests for spines, feature sets and baselines using hand-written rows."""

from datetime import date

import pytest

from promotide.domain import Backtest
from promotide.plans import baselines, evaluation, features, sales
from promotide.sources.sinks import store_partitioned
from tests.support.compare import assert_same_rows, index_by_key, values
from tests.support.tables import (
    SHOPS,
    make_item_row,
    make_predecessor_row,
    make_plan_item_row,
    make_sale_row,
    target,
)

FAMILY_COLUMNS = {"src_familygrp_cd": "F", "brand_sid": 7}


def make_family_stats_row(brand, **statistics):
    return {
        "wshop_cd": "DE",
        "range_plan_cd": 2001,
        "src_familygrp_cd": "F",
        "brand_sid": brand,
        **statistics,
    }


@pytest.fixture(scope="module")
def ladder_dir(make_tables):
    """Create tables where items 1-4 get promotion sales from fallback levels 1-4 and item 5 has no match."""
    families = {
        1: FAMILY_COLUMNS,
        2: FAMILY_COLUMNS,
        3: FAMILY_COLUMNS,
        4: {**FAMILY_COLUMNS, "brand_sid": 8},
        5: {"brand_sid": 7},
    }
    return make_tables(
        shops=SHOPS,
        plan_items=[
            make_plan_item_row(item, mdm_item_sid=item, wt_price=10.0, **family)
            for item, family in families.items()
        ],
        item_master=[
            {
                "mdm_item_sid": item,
                "item_ian": item,
                "range_plan_cd": 2001,
                "orderable_client_ids": [11, 12],
                **family,
            }
            for item, family in families.items()
        ],
        sales_targets=[target(item, 5.0) for item in families],
        shop_sales=[make_sale_row(item) for item in families],
        item_stats=[
            make_item_row(
                1,
                basis="pred",
                wt_avg_sum_sales=100.0,
                wt_avg_promo_type="xyz",
                num_promo=2.9,
            ),
            make_item_row(
                1,
                basis="sim",
                wt_avg_sum_sales=1.0,
                wt_items_used=9,
                avg_wt_price=8.0,
                wt_avg_promo_type="EU",
            ),
            make_item_row(2, basis="pred", wt_items_used=9),
            make_item_row(
                2,
                basis="sim",
                wt_avg_sum_sales=200.0,
                wt_items_used=3,
                wt_avg_promo_type="EU",
            ),
        ],
        family_stats=[
            make_family_stats_row(7, wt_avg_sum_sales=300.0),
            make_family_stats_row(None, wt_avg_sum_sales=400.0),
        ],
    )


def test_each_statistic_falls_back_independently(spark, ladder_dir):
    columns = [
        "wt_avg_sum_sales",
        "wt_avg_based_on",
        "wt_single_based_on",
        "wt_items_used",
        "wt_avg_promo_type",
    ]
    training_df = features.training_set_build(spark, ladder_dir)
    assert values(
        training_df, "item_ian", *columns, "num_promo", "wt_diff_in_sales_price"
    ) == [
        (1, 100, 1, 3, None, None, 2, 2),
        (2, 200, 2, 3, 3, "3", None, None),
        (3, 300, 3, 3, None, None, None, None),
        (4, 400, 4, 4, None, None, None, None),
        (5, None, 0, 0, None, None, None, None),
    ]


def test_predict_set_statistics_match_training_set(spark, ladder_dir):
    predict_df = features.predict_set_build(
        spark, ladder_dir, first_plan=2001, shop="DE"
    ).drop("mdm_item_sid")
    assert_same_rows(
        predict_df,
        features.training_set_build(spark, ladder_dir).select(*predict_df.columns),
    )


def test_predict_set_overwrite_preserves_other_partitions(spark, ladder_dir, tmp_path):
    options = {"first_plan": 1901, "last_plan": 2001, "path": str(tmp_path)}
    for shop in ("DE", "PL", "DE"):
        predict_df = features.predict_set_build(spark, ladder_dir, shop=shop, **options)
        assert values(predict_df.groupBy("wshop_cd").count()) == [(shop, 5)]
    assert spark.read.parquet(f"{tmp_path}/range_plan_cd=2001").count() == 10


def test_backtest_reads_stored_training_set_instead_of_source_tables(
    spark, messy_dir, empty_dir, tmp_path
):
    features.training_set_export(spark, messy_dir, path=str(tmp_path))
    loaded_df = evaluation.modelling_rows(
        spark, empty_dir, backtest=Backtest(training_set_path=str(tmp_path))
    )
    assert_same_rows(loaded_df, evaluation.modelling_rows(spark, messy_dir))


def test_backtest_filters_by_shop_and_excludes_dropped_lines(
    spark, messy_dir, tmp_path
):
    unfiltered_df = evaluation.modelling_rows(spark, messy_dir)
    store_partitioned(unfiltered_df.where("item_ian = 3"), str(tmp_path))
    filtered_backtest = Backtest(
        shops=("PL",), pooled=False, dropped_lines_path=str(tmp_path)
    )
    assert_same_rows(
        evaluation.modelling_rows(spark, messy_dir, backtest=filtered_backtest),
        unfiltered_df.where("wshop_cd = 'PL' AND item_ian != 3"),
    )


def test_exclusions_account_for_every_line(spark, messy_dir):
    line_counts = dict(
        features.training_exclusions(spark, messy_dir)
        .groupBy("outcome")
        .sum("n_lines")
        .collect()
    )
    assert len(line_counts) >= 4
    assert (
        sum(line_counts.values())
        == spark.read.parquet(f"{messy_dir}/plan_items.parquet").distinct().count()
    )
    assert line_counts["kept"] == features.training_spine(spark, messy_dir).count()


@pytest.mark.parametrize(
    "job",
    [
        features.training_set_by_level,
        features.predict_set_by_level,
        features.lines_to_predict,
    ],
)
def test_shop_option_filters_rows_by_shop(spark, messy_dir, job):
    assert_same_rows(
        job(spark, messy_dir, shop="PL"), job(spark, messy_dir).where("wshop_cd = 'PL'")
    )


def test_modal_price_counts_rows_and_breaks_ties_by_lowest_price(spark, make_tables):
    prices_by_item = {
        1: [5.0, 5.0, 3.0, 3.0, None, None, None],
        2: [None],
        3: [0.0, -0.0, -1.0],
    }
    data_dir = make_tables(
        shop_sales=[
            make_sale_row(item, price)
            for item, prices in prices_by_item.items()
            for price in prices
        ]
    )
    modal_price_df = sales.modal_after_promo_price(spark, data_dir).drop("wshop_cd")
    assert values(modal_price_df) == [(1, 3, 2, 7), (2, None, 0, 1), (3, 0, 2, 3)]


def test_promotion_baseline_uses_only_results_known_at_cutoff(spark, make_tables):
    def make_promo_target_row(item, units_sold, plan, start_date, num_days):
        return target(
            item,
            units_sold,
            plan,
            promo_sale_start_dt=start_date,
            sum_from_n_days=num_days,
        )

    data_dir = make_tables(
        plan_items=[
            make_plan_item_row(item, cutoff_time=date(2019, 12, 10), **FAMILY_COLUMNS)
            for item in (1, 2, 3)
        ]
        + [make_plan_item_row(4)],
        predecessors=[
            make_predecessor_row(1, 10),
            make_predecessor_row(2, 20),
            make_predecessor_row(2, 10, rank=2),
            make_predecessor_row(3, 10, rank=3),
            make_predecessor_row(4, 10),
        ],
        sales_targets=[
            make_promo_target_row(10, 11.0, 1901, date(2019, 1, 1), 7),
            make_promo_target_row(10, 0.0, 1904, date(2019, 12, 3), 7),
            make_promo_target_row(10, 33.0, 1907, date(2019, 12, 4), 7),
            make_promo_target_row(20, 44.0, 1901, date(2019, 1, 1), None),
        ],
        family_stats=[
            make_family_stats_row(7),
            make_family_stats_row(None, wt_all_sum_sales=400.0),
        ],
    )
    forecast_df = baselines.promo_baseline(spark, data_dir, shops="DE").drop(
        "wshop_cd", "range_plan_cd"
    )
    assert values(forecast_df) == [
        (1, 1, 10, None, 0),
        (2, 1, 20, 10, 0),
        (3, 1, None, None, 400),
    ]


def test_after_promotion_baseline_detects_predecessors_in_other_shops(
    spark, make_tables
):
    data_dir = make_tables(
        plan_items=[make_plan_item_row(item, **FAMILY_COLUMNS) for item in (1, 2)],
        predecessors=[
            make_predecessor_row(1, 10),
            make_predecessor_row(1, 11, rank=None, mean_sales=1.0),
            make_predecessor_row(1, 12, rank=3, mean_sales=2.0),
            make_predecessor_row(2, 10, shop="SK", mean_sales=3.0),
        ],
        family_stats=[make_family_stats_row(7, nl_avg_weekly_sales=30.0)],
    )
    forecasts_by_item = index_by_key(
        baselines.after_promo_baseline(spark, data_dir, shops=["DE"]), "item_ian"
    )
    assert [forecasts_by_item[item][3:] for item in (1, 2)] == [
        (1, 12, 2),
        (1, None, 30),
    ]
