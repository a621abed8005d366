"""Rule-based baseline forecasts from each line's predecessor items, which any model must outperform."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promotide.domain import FORECAST_SHOPS, ITEM, LINE, PLAN, SHOP
from promotide.operators.reachability import find_nearest_marked_nodes
from promotide.sources import lookups
from promotide.sources.tables import Shops, Tables

# Only the two closest predecessors are considered reliable proxies for an item.
_RANKS = (1, 2)
_PREDECESSOR = [SHOP, "pre_item_ian"]


def _results_with_known_date(tables: Tables) -> DataFrame:
    """Return promotion results with predecessor join keys and the date each result became available."""
    return (
        lookups.promotion_results(tables)
        .selectExpr(
            SHOP,
            "item_ian AS pre_item_ian",
            "range_plan_cd AS pre_range_plan_cd",
            "promo_sale_start_dt",
            "date_add(promo_sale_start_dt, sum_from_n_days) AS known_on",
            "target_sales",
        )
        .where("known_on IS NOT NULL")
    )


def predecessor_history(
    spark: SparkSession, data_dir: str, *, shops: Shops = None
) -> DataFrame:
    """Return all promotion results of each line's two closest predecessors available as of the line's cutoff."""
    tables = Tables(spark, data_dir, shops)
    links_df = (
        tables.read("predecessors")
        .where(F.col("predecessor_x").isin(*_RANKS))
        .select(ITEM, "predecessor_x", *_PREDECESSOR)
        .distinct()
    )
    return (
        links_df.join(_results_with_known_date(tables), _PREDECESSOR)
        .join(tables.read_once("plan_items"), [SHOP, ITEM])
        .where("known_on <= cutoff_time")
        .select(
            *LINE,
            "predecessor_x",
            "pre_item_ian",
            "pre_range_plan_cd",
            "known_on",
            "target_sales",
        )
    )


def _predecessor_candidates(tables: Tables, items_df: DataFrame | None) -> DataFrame:
    """Aggregate each item's predecessor links into ``candidates``: the best ``result`` per rank and availability date.

    ``result`` sorts best first: latest start date, then highest plan code, then lowest item number.
    The array holds at most one entry per rank and date, regardless of how many links an item has.
    """
    links_df = tables.read("predecessors").selectExpr(
        ITEM,
        *_PREDECESSOR,
        f"if(predecessor_x IN {_RANKS}, predecessor_x, NULL) AS rank",
    )
    # Duplicates don't affect min(), and deduplicating after the semi join would prevent splitting skewed item keys.
    links_df = (
        links_df.distinct()
        if items_df is None
        else links_df.join(items_df, [SHOP, ITEM], "left_semi")
    )
    results_df = _results_with_known_date(tables).where("target_sales IS NOT NULL")
    result_struct = "struct(-unix_date(promo_sale_start_dt), -bigint(pre_range_plan_cd), pre_item_ian, target_sales)"
    return (
        links_df.join(results_df, _PREDECESSOR, "left")
        .groupBy(
            SHOP, ITEM, "rank", F.expr("if(rank IS NULL, NULL, known_on) AS known")
        )
        .agg(
            F.expr(f"min({result_struct}) AS result"),
            F.expr("min(pre_item_ian) AS smallest"),
        )
        .groupBy(SHOP, ITEM)
        .agg(
            F.expr(
                "collect_list(struct(result, rank, known)) FILTER (WHERE known IS NOT NULL) AS candidates"
            ),
            *[
                F.expr(f"min(smallest) FILTER (WHERE rank = {rank}) AS smallest_{rank}")
                for rank in _RANKS
            ],
        )
    )


def with_promo_baseline(
    lines_df: DataFrame, tables: Tables, items_df: DataFrame | None = None
) -> DataFrame:
    """Add ``baseline_wt`` and its predecessor items. ``lines_df`` must include a cutoff and family statistics.

    If ``items_df`` is given, only links for its (shop, item) keys are used; other lines are treated
    as having no predecessors.
    """
    best_result_cols = {
        f"best_{rank}": F.expr(
            f"array_min(filter(candidates, c -> c.rank = {rank} AND c.known <= cutoff_time)).result"
        )
        for rank in _RANKS
    }
    fallback_cols = [
        *(f"{name}.target_sales" for name in best_result_cols),
        "brand.wt_all_sum_sales",
        "family.wt_all_sum_sales",
    ]
    return (
        lines_df.join(_predecessor_candidates(tables, items_df), [SHOP, ITEM], "left")
        .withColumns(best_result_cols)
        .selectExpr(
            "*",
            *[
                f"coalesce(best_{rank}.pre_item_ian, smallest_{rank}) AS pred{rank}_item_ian"
                for rank in _RANKS
            ],
            f"coalesce({', '.join(fallback_cols)}) AS baseline_wt",
        )
    )


def with_after_promo_baseline(lines_df: DataFrame, tables: Tables) -> DataFrame:
    """Add ``baseline_nl`` and its predecessor item. ``lines_df`` must include family statistics."""
    closest_predecessor_df = (
        tables.read("predecessors")
        .where("mean_sales IS NOT NULL")
        .groupBy(SHOP, ITEM)
        .agg(
            F.expr(
                "min(struct(predecessor_x IS NULL, predecessor_x, pre_item_ian, mean_sales)) AS closest"
            )
        )
    )
    return lines_df.join(closest_predecessor_df, [SHOP, ITEM], "left").selectExpr(
        "*",
        "closest.pre_item_ian AS pred_item_ian",
        "coalesce(closest.mean_sales, brand.nl_avg_weekly_sales, family.nl_avg_weekly_sales) AS baseline_nl",
    )


def promo_baseline(
    spark: SparkSession, data_dir: str, *, shops: Shops = FORECAST_SHOPS
) -> DataFrame:
    """Compute the rule-based promotion sales forecast, dropping lines where no rule applies.

    Uses the closest predecessor's latest result available as of the line's cutoff. Falls back to
    the second-closest predecessor, then the brand mean within the family, then the family mean.
    """
    tables = Tables(spark, data_dir, shops)
    return (
        with_promo_baseline(
            lookups.with_family_statistics(tables.read_once("plan_items"), tables),
            tables,
        )
        .withColumn("has_predecessors", F.expr("int(candidates IS NOT NULL)"))
        .select(
            *LINE, "has_predecessors", "pred1_item_ian", "pred2_item_ian", "baseline_wt"
        )
        .where("baseline_wt IS NOT NULL")
    )


def after_promo_baseline(
    spark: SparkSession, data_dir: str, *, shops: Shops = FORECAST_SHOPS
) -> DataFrame:
    """Compute the rule-based weekly after-promotion sales forecast, dropping lines where no rule applies.

    Uses the closest predecessor with non-null mean sales. Falls back to the brand mean within the
    family, then the family mean. ``has_predecessors`` is evaluated across all shops.
    """
    tables = Tables(spark, data_dir, shops)
    linked_items_df = (
        Tables(spark, data_dir)
        .read("predecessors")
        .selectExpr(ITEM, "1 AS linked")
        .distinct()
    )
    return (
        with_after_promo_baseline(
            lookups.with_family_statistics(tables.read_once("plan_items"), tables),
            tables,
        )
        .where("baseline_nl IS NOT NULL")
        .join(linked_items_df, ITEM, "left")
        .selectExpr(
            *LINE,
            "coalesce(linked, 0) AS has_predecessors",
            "pred_item_ian",
            "baseline_nl",
        )
    )


def predecessor_chain_sales(
    spark: SparkSession, data_dir: str, *, shops: Shops = None
) -> DataFrame:
    """Traverse each item's chain of closest predecessors to the nearest ancestor with sales in the same shop.

    Returns the ancestor, the hop count and the ancestor's latest promotion result. All are null if
    the chain ends or cycles without reaching such an ancestor.
    """
    tables = Tables(spark, data_dir, shops)
    edges_df = (
        tables.read("predecessors")
        .where("predecessor_x = 1")
        .selectExpr(SHOP, "item_ian AS node", "pre_item_ian AS next")
    )
    latest_sales_df = (
        lookups.actual_sales(tables)
        .groupBy(SHOP, F.col(ITEM).alias("node"))
        .agg(
            F.max(PLAN).alias("ancestor_plan"),
            F.max_by("target", PLAN).alias("target_sales"),
        )
    )
    return (
        find_nearest_marked_nodes(edges_df, latest_sales_df, [SHOP])
        .withColumnsRenamed({"node": ITEM, "found": "ancestor_ian"})
        .select(SHOP, ITEM, "ancestor_ian", "hops", "ancestor_plan", "target_sales")
    )
