"""Cleaned lookup views shared by several jobs, each with one row per join key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promotide.domain import EMBEDDINGS, ITEM, LINE, PLAN, SHOP, VERSION
from promotide.sources.tables import Tables

FAMILY = [SHOP, PLAN, "src_familygrp_cd"]
FAMILY_BRAND = [*FAMILY, "brand_sid"]


def clients(tables: Tables) -> DataFrame:
    """Return the ``client_id`` for each shop code."""
    return tables.read("shops").select(F.col("client_cd").alias(SHOP), "client_id")


def line_targets(tables: Tables) -> DataFrame:
    """Return ``target_wt`` and ``target_nl`` per line; ``promoted`` flags any wt row, even with null sales."""
    return (
        tables.read("sales_targets")
        .groupBy(*LINE)
        .agg(
            F.expr("max(target_sales) FILTER (WHERE sales_type = 'wt') AS target_wt"),
            F.expr("max(target_sales) FILTER (WHERE sales_type = 'nl') AS target_nl"),
            F.expr("bool_or(sales_type = 'wt') AS promoted"),
        )
    )


def promotion_results(tables: Tables) -> DataFrame:
    """Return the deduplicated wt sales target row for each line, regardless of its value."""
    return tables.read_once("sales_targets", F.expr("sales_type = 'wt'"))


def actual_sales(tables: Tables) -> DataFrame:
    """Return the lines with positive promotion sales, with units sold as ``target``."""
    sales_df = tables.read_once(
        "sales_targets", F.expr("sales_type = 'wt' AND target_sales > 0")
    )
    return sales_df.selectExpr(*LINE, "target_sales AS target")


def known_items(tables: Tables) -> DataFrame:
    """Return the distinct items in the item master across all plans."""
    return tables.read("item_master").select(ITEM).distinct()


def with_embeddings(df: DataFrame, tables: Tables) -> DataFrame:
    """Left join the name embeddings on item version; unmatched rows get nulls."""
    return df.join(
        tables.read("item_master").select(VERSION, *EMBEDDINGS), VERSION, "left"
    )


def with_family_statistics(df: DataFrame, tables: Tables) -> DataFrame:
    """Left join family statistics across all brands (``family.*``) and for the row's brand (``brand.*``)."""
    family_stats_df = (
        tables.read("family_stats").where("brand_sid IS NULL").drop("brand_sid")
    )
    brand_stats_df = tables.read("family_stats").where("brand_sid IS NOT NULL")
    joined_df = df.join(family_stats_df.alias("family"), FAMILY, "left")
    return joined_df.join(brand_stats_df.alias("brand"), FAMILY_BRAND, "left")


def with_item_statistics(df: DataFrame, tables: Tables) -> DataFrame:
    """Left join the statistics of each line's predecessors (``pred.*``) and similar items (``sim.*``)."""
    for basis in ("pred", "sim"):
        stats_df = tables.read("item_stats").where(F.col("basis") == basis)
        df = df.join(stats_df.alias(basis), LINE, "left")
    return df
