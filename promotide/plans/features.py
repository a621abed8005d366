"""Feature sets for training and prediction.

A *spine* holds the lines to compute features for. Each is joined to sales statistics at four fallback levels: its
predecessors (1), similar items (2), its brand within its family (3) and the whole family (4).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from promotide.domain import (
    UPCOMING_PLAN,
    DECAY_RATES,
    EMBEDDINGS,
    ITEM,
    LINE,
    PLAN,
    PROMOTION_NUMBERS,
    SALES_KINDS,
    SHOP,
    VERSION,
    WEB_CLIENTS,
    Backtest,
    decay_column_names,
)
from promotide.functions.arrays import array_difference
from promotide.functions.codes import own_brand_flag, promotion_number
from promotide.operators.ladder import FallbackHierarchy
from promotide.plans.baselines import with_after_promo_baseline, with_promo_baseline
from promotide.plans.sales import modal_item_prices
from promotide.sources import lookups
from promotide.sources.schemas import SHARED_STATISTICS
from promotide.sources.sinks import read_partitioned, store_partitioned
from promotide.sources.tables import Tables, filter_by_shops
from promotide.sources.workspace import new_scratch_path

_MEASURES = [
    *decay_column_names("avg_wt_price"),
    *SHARED_STATISTICS,
    "nl_single_weekly_sales",
    "wt_single_sum_sales",
    "store_sales_wt",
]
_LEVEL_STATISTICS = [
    *_MEASURES,
    "num_promo",
    "num_promo_all",
    "promo_date",
    "wt_avg_promo_type",
]
_LINE_ATTRIBUTES = [
    "brand_type_cd",
    "tv_fg",
    "promotion_medium_type",
    "sell_off_horizon",
    "promo_qty",
    "after_promo_qty",
    "wt_price",
    "nl_price",
    "target_wt",
    "target_nl",
]
_PRICE_GAPS = [
    f"{kind.price} - {kind.past_price(rate)} AS {kind.price_gap(rate)}"
    for kind in SALES_KINDS
    for rate in DECAY_RATES
]
_PREDICT_SET_PARTITION_COLUMNS = (PLAN, SHOP)
_LEVEL_NUMBERS = [f"level AS {kind.based_on}" for kind in SALES_KINDS]


def _item_level_columns(source: str) -> dict[str, str]:
    detail_cols = [
        f"{kind.name}_{suffix}"
        for kind in SALES_KINDS
        for suffix in ("items_used", "single_item_ian")
    ]
    return {
        **{
            name: f"{source}.{name}"
            for name in [*_LEVEL_STATISTICS, *detail_cols, "wt_single_promo_type"]
        },
        "wt_avg_wt_price_in_items_used": f"{source}.avg_wt_price",
        "nl_avg_sales_price_in_items_used": f"{source}.avg_nl_price",
    }


def _family_level_columns(source: str) -> dict[str, str]:
    """Map features to family-level columns. A family has no closest item, so single-item features use its means."""
    return {
        **{
            name: f"{source}.{name}"
            for name in [*SHARED_STATISTICS, "store_sales_wt", "wt_avg_promo_type"]
        },
        **{kind.single_sales: f"{source}.{kind.mean_sales}" for kind in SALES_KINDS},
        "wt_single_promo_type": f"{source}.wt_avg_promo_type",
    }


FALLBACK_HIERARCHY = FallbackHierarchy(
    [
        _item_level_columns("pred"),
        _item_level_columns("sim"),
        _family_level_columns("brand"),
        _family_level_columns("family"),
    ]
)


def _with_level_statistics(spine: DataFrame, tables: Tables) -> DataFrame:
    # Join the wide item statistics last, in one shared shuffle, so they are never shuffled twice.
    return lookups.with_item_statistics(
        lookups.with_family_statistics(spine, tables), tables
    )


def _with_fallback(df: DataFrame, keep: list[str]) -> DataFrame:
    """Coalesce each statistic across the fallback levels and record the source level."""

    def coalesce_exprs(*names: str) -> list[str]:
        return [f"{FALLBACK_HIERARCHY.value(name)} AS {name}" for name in names]

    level_exprs, count_exprs = [], []
    for kind in SALES_KINDS:
        level_exprs.append(
            f"{FALLBACK_HIERARCHY.level(kind.mean_sales)} AS {kind.based_on}"
        )
        level_exprs.append(
            f"{FALLBACK_HIERARCHY.level(kind.single_sales)} AS {kind.name}_single_based_on"
        )
        items_used_col = f"{kind.name}_items_used"
        count_exprs.append(
            f"{FALLBACK_HIERARCHY.companion(kind.mean_sales, items_used_col)} AS {items_used_col}"
        )
    promo_type_cols = ["wt_single_promo_type", "wt_avg_promo_type"]
    coalesced = df.selectExpr(
        *keep,
        *coalesce_exprs(*_MEASURES),
        *[
            f"try_cast({FALLBACK_HIERARCHY.value(name)} AS int) AS {name}"
            for name in ("num_promo", "num_promo_all")
        ],
        *coalesce_exprs("promo_date"),
        *level_exprs,
        *count_exprs,
        *coalesce_exprs(
            "wt_avg_wt_price_in_items_used", "nl_avg_sales_price_in_items_used"
        ),
        *coalesce_exprs("wt_single_item_ian", "nl_single_item_ian", *promo_type_cols),
    )
    return coalesced.withColumns(
        {name: promotion_number(name).cast("string") for name in promo_type_cols}
    )


def _unpivot_levels(spine: DataFrame, tables: Tables) -> DataFrame:
    return (
        _with_level_statistics(spine, tables)
        .selectExpr(
            *spine.columns, FALLBACK_HIERARCHY.as_rows(_LEVEL_STATISTICS, "level")
        )
        .withColumn("wt_avg_promo_type", promotion_number("wt_avg_promo_type"))
    )


def _in_plan_range(first_plan: int, last_plan: int | None) -> Column:
    return F.col(PLAN).between(
        first_plan, first_plan if last_plan is None else last_plan
    )


def _has_known_promotion() -> Column:
    return F.col("sale_promo_type_cd").isin(*PROMOTION_NUMBERS)


def _planned_lines(tables: Tables, condition: Column) -> DataFrame:
    """Return the matching lines of known shops, with their client ID and with codes encoded for the models."""
    encoded_cols = {
        "brand_type_cd": own_brand_flag(),
        "promotion_medium_type": promotion_number("sale_promo_type_cd"),
    }
    return (
        tables.read_once("plan_items", condition)
        .join(lookups.clients(tables), SHOP)
        .withColumns(encoded_cols)
    )


def _training_lines(tables: Tables) -> DataFrame:
    return (
        _planned_lines(tables, _has_known_promotion())
        .join(
            lookups.line_targets(tables).where("target_wt > 0 OR target_nl > 0"), LINE
        )
        .join(modal_item_prices(tables), [SHOP, ITEM])
        .select(
            *LINE,
            "client_id",
            VERSION,
            "src_familygrp_cd",
            "brand_sid",
            "brand_type_cd",
            "promotion_medium_type",
            "tv_fg",
            "sell_off_horizon",
            "wt_price",
            "nl_price",
            "promo_qty",
            "after_promo_qty",
            "target_wt",
            "target_nl",
            "cutoff_time",
        )
    )


def _orderable_versions(tables: Tables, plan_filter: Column) -> DataFrame:
    web_clients = (
        tables.read("shops")
        .where(F.col("client_cd").isin(*WEB_CLIENTS))
        .selectExpr("client_id", f"right(client_cd, 2) AS {SHOP}")
    )
    return (
        tables.read("item_master")
        .where(plan_filter & F.col("brand_sid").isNotNull())
        .withColumn("client_id", F.explode(F.array_distinct("orderable_client_ids")))
        .join(filter_by_shops(web_clients, tables.shops), "client_id")
        .withColumn("brand_type_cd", own_brand_flag())
        .select(
            *LINE,
            VERSION,
            "brand_type_cd",
            "src_familygrp_cd",
            "brand_sid",
            *EMBEDDINGS,
        )
    )


def _with_baselines(
    lines: DataFrame, tables: Tables, backtest: Backtest | None
) -> DataFrame:
    if backtest is None:
        return with_after_promo_baseline(with_promo_baseline(lines, tables), tables)
    tables = Tables(tables.spark, tables.data_dir, backtest.shops)
    is_test_line = _in_plan_range(
        backtest.first_test_plan, backtest.last_test_plan
    ) & F.col(SHOP).isin(*backtest.shops)
    test_items = tables.read("plan_items").where(is_test_line)
    df = with_after_promo_baseline(
        with_promo_baseline(lines, tables, test_items), tables
    )
    return df.withColumns(
        {
            kind.baseline: F.when(is_test_line, F.col(kind.baseline))
            for kind in SALES_KINDS
        }
    )


def training_features(
    tables: Tables,
    embeddings: bool = False,
    baselines: bool = False,
    backtest: Backtest | None = None,
) -> DataFrame:
    """Build the training set. Name embeddings and rule-based baselines are opt-in because they need extra joins.

    If ``backtest`` is given, baselines are computed only for its test lines and are null elsewhere.
    """
    df = _training_lines(tables)
    if embeddings:
        df = lookups.with_embeddings(df, tables)
    df = lookups.with_family_statistics(df, tables)
    if baselines:
        df = _with_baselines(df, tables, backtest)
    line_cols = [*LINE, *_LINE_ATTRIBUTES, *(EMBEDDINGS if embeddings else [])]
    baseline_cols = [kind.baseline for kind in SALES_KINDS] if baselines else []
    features = _with_fallback(
        lookups.with_item_statistics(df, tables), [*line_cols, *baseline_cols]
    )
    return features.selectExpr(
        *[name for name in features.columns if name not in baseline_cols],
        *_PRICE_GAPS,
        *baseline_cols,
    )


def planned_features(
    tables: Tables, first_plan: int = UPCOMING_PLAN, last_plan: int | None = None
) -> DataFrame:
    """Build features for ``lines_to_predict`` as in training, using the planned price for both sales kinds."""
    plan_filter = _in_plan_range(first_plan, last_plan)
    master_keys = (
        tables.read("item_master").where(plan_filter).select(ITEM, PLAN).distinct()
    )
    line_cols = [
        *LINE,
        "brand_type_cd",
        "tv_fg",
        "promotion_medium_type",
        "sell_off_horizon",
        "wt_price",
    ]
    lines = (
        _planned_lines(tables, plan_filter)
        .join(master_keys, [ITEM, PLAN])
        .select(*line_cols, "src_familygrp_cd", "brand_sid")
    )
    return _with_fallback(
        _with_level_statistics(lines, tables), [*line_cols, "wt_price AS nl_price"]
    ).selectExpr("*", *_PRICE_GAPS)


def training_spine(
    spark: SparkSession, data_dir: str, *, shop: str | None = None
) -> DataFrame:
    """Select the lines eligible for training, with their client, targets and modal after-promotion price.

    A line needs a known shop and promotion code, a positive target of either kind, and
    after-promotion sales of its item in that shop.
    """
    return _training_lines(Tables(spark, data_dir, shop)).drop("cutoff_time")


def training_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines per shop and plan by outcome: kept for training, or the first matching exclusion reason."""
    tables = Tables(spark, data_dir)
    after_promo_items = (
        tables.read("shop_sales")
        .where("sales_type = 'nl'")
        .selectExpr(SHOP, ITEM, "true AS sold_off")
        .distinct()
    )
    outcome = (
        F.when(F.col("client_id").isNull(), "unknown_shop")
        .when(promotion_number("sale_promo_type_cd").isNull(), "unknown_promo")
        .when(F.expr("(target_wt > 0 OR target_nl > 0) IS NOT TRUE"), "no_target")
        .when(F.col("sold_off").isNull(), "no_after_promo_sales")
        .otherwise("kept")
    )
    return (
        tables.read_once("plan_items")
        .join(lookups.clients(tables), SHOP, "left")
        .join(lookups.line_targets(tables), LINE, "left")
        .join(after_promo_items, [SHOP, ITEM], "left")
        .groupBy(SHOP, PLAN, outcome.alias("outcome"))
        .agg(F.count("*").alias("n_lines"))
    )


def training_set_build(
    spark: SparkSession, data_dir: str, *, shop: str | None = None
) -> DataFrame:
    """Build the training set with one row per line, taking each statistic from the first non-null level.

    The ``based_on`` columns hold that level, or 0 if there is none, and the ``diff`` columns
    compare the line's prices with historical prices.
    """
    return training_features(Tables(spark, data_dir, shop), embeddings=True)


def training_set_export(
    spark: SparkSession,
    data_dir: str,
    *,
    shop: str | None = None,
    path: str | None = None,
) -> DataFrame:
    """Write the training set with both rule-based baselines, partitioned by shop, and return the stored rows.

    A backtest configured with ``path`` reads this export, which avoids a full sales scan in every model job.
    """
    features = training_features(
        Tables(spark, data_dir, shop), embeddings=True, baselines=True
    )
    return filter_by_shops(
        store_partitioned(
            features, path or new_scratch_path(spark, "training_set"), shops=shop
        ),
        shop,
    )


def training_set_by_level(
    spark: SparkSession, data_dir: str, *, shop: str | None = None
) -> DataFrame:
    """Build the training set in long format: four rows per line, each with one level's statistics."""
    tables = Tables(spark, data_dir, shop)
    return _unpivot_levels(
        lookups.with_embeddings(_training_lines(tables), tables), tables
    ).selectExpr(
        *LINE,
        *_LEVEL_NUMBERS,
        *_LINE_ATTRIBUTES,
        *_PRICE_GAPS,
        *EMBEDDINGS,
        *_LEVEL_STATISTICS,
    )


def price_gaps_by_level(
    spark: SparkSession, data_dir: str, *, shop: str | None = None
) -> DataFrame:
    """Subtract each level's historical prices from each training line's prices, returning four-element arrays."""
    tables = Tables(spark, data_dir, shop)
    gap_cols = [
        array_difference(
            F.array_repeat(kind.price, len(FALLBACK_HIERARCHY.levels)),
            F.expr(FALLBACK_HIERARCHY.as_list(kind.past_price(rate))),
        ).alias(kind.price_gap(rate))
        for kind in SALES_KINDS
        for rate in DECAY_RATES
    ]
    return _with_level_statistics(_training_lines(tables), tables).select(
        *LINE, *gap_cols
    )


def predict_spine(
    spark: SparkSession,
    data_dir: str,
    *,
    first_plan: int = UPCOMING_PLAN,
    last_plan: int | None = None,
    shop: str | None = None,
) -> DataFrame:
    """List the branded item versions in the upcoming plans that each forecast shop's web client can order."""
    return (
        _orderable_versions(
            Tables(spark, data_dir, shop), _in_plan_range(first_plan, last_plan)
        )
        .drop(*EMBEDDINGS)
        .withColumn("brand_famgrp", F.expr("concat(src_familygrp_cd, '_', brand_sid)"))
    )


def predict_set_build(
    spark: SparkSession,
    data_dir: str,
    *,
    first_plan: int = UPCOMING_PLAN,
    last_plan: int | None = None,
    shop: str | None = None,
    path: str | None = None,
) -> DataFrame:
    """Build and write features for all orderable items in the upcoming plans, partitioned by plan and shop.

    The statistics follow the same rules as in training. Prices, promotion settings and targets
    don't exist yet; planners supply them later.
    """
    tables = Tables(spark, data_dir, shop)
    versions = _orderable_versions(tables, _in_plan_range(first_plan, last_plan))
    features = _with_fallback(
        _with_level_statistics(versions, tables),
        [*LINE, VERSION, "brand_type_cd", *EMBEDDINGS],
    )
    plans = range(first_plan, (last_plan or first_plan) + 1)
    predict_set = store_partitioned(
        features,
        path or new_scratch_path(spark, "predict_set"),
        _PREDICT_SET_PARTITION_COLUMNS,
        shop,
        plans,
    )
    return filter_by_shops(
        predict_set.where(_in_plan_range(first_plan, last_plan)), shop
    )


def open_predict_set(tables: Tables, plan: int, path: str | None) -> DataFrame:
    """Read a plan's prediction set from ``path``, or build it in the shared scratch directory if ``path`` is None."""
    if path is None:
        return predict_set_build(
            tables.spark, tables.data_dir, first_plan=plan, shop=tables.shops
        )
    predict_set = read_partitioned(
        tables.spark, path, by=_PREDICT_SET_PARTITION_COLUMNS
    )
    return filter_by_shops(predict_set.where(F.col(PLAN) == plan), tables.shops)


def predict_set_by_level(
    spark: SparkSession,
    data_dir: str,
    *,
    first_plan: int = UPCOMING_PLAN,
    last_plan: int | None = None,
    shop: str | None = None,
) -> DataFrame:
    """Return one row of statistics per level for each orderable item in the upcoming plans, for planner review."""
    tables = Tables(spark, data_dir, shop)
    return _unpivot_levels(
        _orderable_versions(tables, _in_plan_range(first_plan, last_plan)), tables
    ).selectExpr(
        *LINE,
        VERSION,
        *_LEVEL_NUMBERS,
        "brand_type_cd",
        *EMBEDDINGS,
        *_LEVEL_STATISTICS,
    )


def lines_to_predict(
    spark: SparkSession,
    data_dir: str,
    *,
    first_plan: int = UPCOMING_PLAN,
    last_plan: int | None = None,
    shop: str | None = None,
) -> DataFrame:
    """List the lines already in the upcoming plans, with one row per line and distinct item master name."""
    tables = Tables(spark, data_dir, shop)
    plan_filter = _in_plan_range(first_plan, last_plan)
    item_names = (
        tables.read("item_master")
        .where(plan_filter)
        .select(ITEM, PLAN, "mdm_item_name")
        .distinct()
    )
    return (
        _planned_lines(tables, plan_filter)
        .drop("mdm_item_name")
        .join(item_names, [ITEM, PLAN])
        .selectExpr(
            *LINE,
            "client_id",
            VERSION,
            "mdm_item_name",
            "src_familygrp_cd",
            "brand_sid",
            "brand_type_cd",
            "promotion_medium_type",
            "tv_fg",
            "sell_off_horizon",
            "wt_price AS sales_price",
            "promo_qty",
            "after_promo_qty",
            "sell_off_period_end",
        )
    )
