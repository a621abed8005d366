"""Forecast requests from planners. Each request references historical lines to compare a new item with."""

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promotide.domain import EMBEDDINGS, ITEM, LINE, PLAN, PROMOTION_NUMBERS, SHOP
from promotide.functions.codes import promotion_number
from promotide.operators.joins import salted_join
from promotide.operators.ladder import FallbackHierarchy
from promotide.operators.recency import decayed_mean, with_recency_weights
from promotide.plans.base_set import open_base_set, get_historical_lines
from promotide.sources import lookups
from promotide.sources.memory import create_local_df
from promotide.sources.schemas import SCHEMAS
from promotide.sources.sinks import store_new
from promotide.sources.tables import Tables
from promotide.sources.workspace import checkpoint, new_scratch_path

REQUEST = "request_id"

_SIDES = ("wt", "nl")
_SETTINGS = [
    "range_plan_cd_predict",
    "tv_fg",
    "sell_off_horizon",
    "wt_avg_based_on",
    "nl_avg_based_on",
    "promotion_medium_type",
    "price",
]

# Maps model input names to the request features that supply them.
_MODEL_INPUTS = {
    "num_promo": "wt_pred_num_promo",
    "promo_date": "wt_pred_promo_date",
    "nl_avg_weekly_sales": "avg_weekly_sales_nl",
    "daily_sales": "avg_daily_sales",
    "wt_price": "price",
}

# Aggregates computed per promotion type. Each builds a SQL expression from the type's filter condition.
_PROMO_TYPE_AGGREGATES: dict[str, Callable[[str], str]] = {
    "num_promo": lambda condition: f"avg(num_promo) FILTER (WHERE {condition})",
    "promo_date": lambda condition: f"min(promo_date) FILTER (WHERE {condition})",
    "decay_25_wt_avg_sum_sales": lambda condition: decayed_mean(
        "sales_wt", 25, f"wt_flag = 1 AND {condition}"
    ),
    "decay_50_wt_avg_sum_sales": lambda condition: decayed_mean(
        "sales_wt", 50, f"wt_flag = 1 AND {condition}"
    ),
}
_TYPE_CONDITIONS = {
    code.lower(): f"wt_promo_type = {number}"
    for code, number in PROMOTION_NUMBERS.items()
}


def create_requests_df(spark: SparkSession, asked: pd.DataFrame) -> DataFrame:
    """Convert a small pandas DataFrame of requests to the declared schema, adding ids if the column is absent."""
    records = asked.astype(object).where(asked.notna(), None).to_dict("records")
    rows = [
        {REQUEST: request_id, **record}
        for request_id, record in enumerate(records, start=1)
    ]
    return create_local_df(spark, rows, SCHEMAS["forecast_requests"])


def _explode_request_pairs(requests: DataFrame) -> DataFrame:
    """Return one row per request and distinct non-null (item, plan) pair.

    ``wt_flag`` and ``nl_flag`` mark whether the item appears in that side's list, under any plan. Arrays are
    zipped before exploding to keep pairs aligned. Requests already partitioned by id need no shuffle here.
    """
    pair_arrays = [f"""coalesce(zip_with(
                item_ian_used_{side}, coalesce(range_plan_cd_{side}, array()),
                (item, plan) -> (item AS item_ian_used, plan + 0D AS plan, '{side}' AS side)
            ), array())""" for side in _SIDES]
    flags = [F.expr(f"int(any(side = '{side}')) AS {side}_flag") for side in _SIDES]
    return (
        requests.repartition(REQUEST)
        .selectExpr(REQUEST, SHOP, ITEM, f"inline(concat({', '.join(pair_arrays)}))")
        .where("item_ian_used IS NOT NULL")
        .groupBy(REQUEST, "item_ian_used")
        .agg(
            F.first(SHOP).alias(SHOP),
            F.first(ITEM).alias(ITEM),
            *flags,
            F.collect_set("plan").alias("plans"),
        )
        .withColumn("plan_used", F.explode("plans"))
        .select(REQUEST, "item_ian_used", "plan_used", SHOP, ITEM, "wt_flag", "nl_flag")
    )


def _join_historical_lines(
    requests: DataFrame, lines: DataFrame, scanned_twice: bool = False
) -> DataFrame:
    """Join each (item, plan) pair to its historical line, keeping only the id and flags from the request.

    ``lines`` should be read from storage. Both sides then go through a fresh shuffle, which lets adaptive
    query execution (AQE) split skewed join keys, i.e. lines referenced by a large share of the requests.
    When AQE is disabled, as in streaming micro-batches, those keys are salted instead. When salting, or if
    the result will be ``scanned_twice``, the pairs are checkpointed so requests are exploded only once.
    """
    int_plan = f"if(plan_used % 1 = 0, try_cast(plan_used AS int), NULL) AS {PLAN}"
    pairs = _explode_request_pairs(requests).selectExpr(
        REQUEST, SHOP, f"item_ian_used AS {ITEM}", int_plan, "wt_flag", "nl_flag"
    )
    if requests.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() == "true":
        return (checkpoint(pairs) if scanned_twice else pairs).join(lines, LINE)
    return salted_join(checkpoint(pairs), lines, LINE, REQUEST)


def _coalesce_by_promo_type(aggregate_name: str, integer_type: str) -> str:
    """Build SQL for the first non-null aggregate in promotion type order, cast to ``integer_type``.

    Casting to single precision first prevents a mean like 41.99999999999999 from being truncated to 41.
    """
    by_type = ", ".join(
        _PROMO_TYPE_AGGREGATES[aggregate_name](condition)
        for condition in _TYPE_CONDITIONS.values()
    )
    return f"try_cast(float(coalesce({by_type})) AS {integer_type})"


def build_request_features(
    requests: DataFrame, base_set: DataFrame, rank_per_request: bool = False
) -> DataFrame:
    """Aggregate the base set lines referenced by each request into model inputs.

    ``requests`` has one row per request. Plans are ranked by recency across all requests. With
    ``rank_per_request`` they are ranked within each request, making its features independent of the others.
    """
    is_wt, is_nl = "wt_flag = 1", "nl_flag = 1"
    wt_price = f"avg(wt_price) FILTER (WHERE {is_wt})"
    nl_price = decayed_mean("nl_price", 75, is_nl)
    # These are subtracted from the request's own price after the join.
    historical_prices = {
        "wt_diff_in_sales_price": wt_price,
        "nl_diff_75_in_sales_price": nl_price,
    }
    features = {
        "brand_type_cd": "max_by(brand_type_cd, struct(range_plan_cd, item_ian))",
        "item_ian_used_wt": f"sort_array(collect_set(item_ian) FILTER (WHERE {is_wt}))",
        "item_ian_used_nl": f"sort_array(collect_set(item_ian) FILTER (WHERE {is_nl}))",
        "wt_avg_promo_type": "min(wt_promo_type)",
        "avg_daily_sales": "avg(daily_sales)",
        "decay_50_daily_sales": decayed_mean("daily_sales", 50),
        "avg_weekly_sales_nl": f"avg(sales_nl) FILTER (WHERE {is_nl})",
        **{
            f"decay_{rate}_nl_avg_weekly_sales": decayed_mean("sales_nl", rate, is_nl)
            for rate in (25, 50, 75)
        },
        "daily_sales_nl": f"avg(daily_sales_nl) FILTER (WHERE {is_nl})",
        "decay_75_avg_nl_price": nl_price,
        "store_sales_wt": f"avg(store_sales_wt) FILTER (WHERE {is_wt})",
        "avg_wt_price": wt_price,
        **historical_prices,
        "decay_25_wt_avg_sum_sales": _coalesce_by_promo_type(
            "decay_25_wt_avg_sum_sales", "bigint"
        ),
        "decay_50_wt_avg_sum_sales": _coalesce_by_promo_type(
            "decay_50_wt_avg_sum_sales", "bigint"
        ),
        "wt_pred_num_promo": _coalesce_by_promo_type("num_promo", "int"),
        "wt_pred_promo_date": _coalesce_by_promo_type("promo_date", "int"),
    }
    encoded = requests.withColumn(
        "promotion_medium_type", promotion_number("promotion_medium_type")
    )
    # Wrap the id in a struct to make the join null-safe.
    join_key = F.struct(REQUEST).alias("_request")
    settings = encoded.select(join_key, REQUEST, SHOP, ITEM, *_SETTINGS).dropDuplicates(
        ["_request"]
    )
    lines = base_set.drop("mdm_item_name", *EMBEDDINGS)
    matches = _join_historical_lines(
        requests, lines, scanned_twice=not rank_per_request
    ).select(join_key, "*")
    # Both branches partition the matches by request, so the much wider partial aggregates are never shuffled.
    if rank_per_request:
        matches = with_recency_weights(matches, within=["_request"])
    else:
        # Sort so that floating-point sums don't depend on the base set's row order.
        matches = (
            with_recency_weights(matches)
            .repartition("_request")
            .sortWithinPartitions(ITEM, PLAN)
        )
    aggregated = matches.groupBy("_request").agg(
        *[F.expr(f"{expr} AS {name}") for name, expr in features.items()]
    )
    price_diffs = {name: F.col("price") - F.col(name) for name in historical_prices}
    return (
        settings.join(aggregated, "_request").withColumns(price_diffs).drop("_request")
    )


def as_model_inputs(features: DataFrame) -> DataFrame:
    """Copy request features to the column names used in the training set."""
    return features.withColumns(
        {name: F.col(feature) for name, feature in _MODEL_INPUTS.items()}
    )


def request_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each request's lists into distinct historical (item, plan) pairs, with ``wt`` and ``nl`` flags."""
    return _explode_request_pairs(
        Tables(spark, data_dir).read_once("forecast_requests")
    )


def request_features(
    spark: SparkSession,
    data_dir: str,
    *,
    shop: str | None = None,
    base_set_path: str | None = None,
    rank_per_request: bool = False,
) -> DataFrame:
    """Build model inputs per request: unweighted and recency-weighted means over the referenced lines.

    Reads the base set at ``base_set_path``, or exports one first. Unmatched requests are dropped.
    """
    tables = Tables(spark, data_dir, shop)
    base_set = open_base_set(tables, base_set_path).read(shop)
    return build_request_features(
        tables.read_once("forecast_requests"), base_set, rank_per_request
    )


def request_promo_type_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the promotion and sales aggregates of each request's historical lines by promotion type."""
    tables = Tables(spark, data_dir)
    lines = checkpoint(
        get_historical_lines(tables).select(
            *LINE, "wt_promo_type", "num_promo", "promo_date", "sales_wt"
        )
    )
    columns = [
        F.expr(f"{aggregate(condition)} AS {name}_{suffix}")
        for name, aggregate in _PROMO_TYPE_AGGREGATES.items()
        for suffix, condition in _TYPE_CONDITIONS.items()
    ]
    matches = _join_historical_lines(tables.read_once("forecast_requests"), lines)
    return with_recency_weights(matches).groupBy(REQUEST).agg(*columns)


def request_validation(
    spark: SparkSession, data_dir: str, *, quarantine_path: str | None = None
) -> DataFrame:
    """Validate each request and quarantine the invalid ones with all their columns and the first failed check.

    Each run writes its own quarantine table, so ``quarantine_path`` must not exist yet.
    """
    tables = Tables(spark, data_dir)
    requests = tables.read_once("forecast_requests")
    lines = checkpoint(get_historical_lines(tables).select(*LINE))
    match_counts = (
        _join_historical_lines(requests, lines)
        .groupBy(REQUEST)
        .agg(F.expr("int(count(*)) AS n_matched"))
    )
    pair_counts = (
        _explode_request_pairs(requests)
        .groupBy(REQUEST)
        .agg(F.expr("int(count(*)) AS n_pairs"))
    )
    length_mismatch = " OR ".join(
        f"coalesce(array_size(item_ian_used_{side}), 0) != coalesce(array_size(range_plan_cd_{side}), 0)"
        for side in _SIDES
    )
    status = (
        F.when(F.col("client_id").isNull(), "unknown_shop")
        .when(F.expr(length_mismatch), "unequal_lists")
        .when(F.col("n_pairs") == 0, "no_pairs")
        .when(F.col("n_matched") == 0, "no_history")
        .otherwise("ok")
    )
    validated = checkpoint(
        requests.join(pair_counts, REQUEST, "left")
        .join(match_counts, REQUEST, "left")
        .join(lookups.clients(tables), SHOP, "left")
        .fillna(0, ["n_pairs", "n_matched"])
        .select(*requests.columns, status.alias("status"), "n_pairs", "n_matched")
    )
    store_new(
        validated.where("status != 'ok'"),
        quarantine_path or new_scratch_path(spark, "quarantine"),
    )
    return validated.select(REQUEST, "status", "n_pairs", "n_matched")


def decayed_sales_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency-weighted mean sales per shop and item, with one column per promotion type.

    Each plan has half the weight of the next newer one. ``decay_50_sales`` is the first non-null
    value in promotion type order, and ``promo_type`` is that type's number.
    """
    tables = Tables(spark, data_dir)
    lines = (
        tables.read_once(
            "plan_items", F.col("sale_promo_type_cd").isin(*PROMOTION_NUMBERS)
        )
        .withColumn("wt_promo_type", promotion_number("sale_promo_type_cd"))
        .join(lookups.promotion_results(tables), LINE)
        .select(*LINE, "wt_promo_type", "target_sales")
    )
    sales_by_type = {
        f"sales_{suffix}": decayed_mean("target_sales", 50, condition)
        for suffix, condition in _TYPE_CONDITIONS.items()
    }
    fallback = FallbackHierarchy([{"sales": column} for column in sales_by_type])
    return (
        with_recency_weights(lines)
        .groupBy(SHOP, ITEM)
        .agg(
            *[
                F.expr(f"{aggregate} AS {name}")
                for name, aggregate in sales_by_type.items()
            ]
        )
        .selectExpr(
            "*",
            f"{fallback.value('sales')} AS decay_50_sales",
            f"nullif({fallback.level('sales')}, 0) AS promo_type",
        )
    )
