"""Aggregates of the raw web and store sales, the largest tables.

Sales rows are always partially aggregated before any shuffle or join, so an item or line
that accounts for a large share of the rows does not cause skew.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from promotide.domain import ITEM, LINE, LINE_SCHEMA, PLAN, SHOP, VERSION
from promotide.functions.dates import next_possible_cutoff, selection_cutoff
from promotide.operators.profile import QUARTILES, moments
from promotide.operators.quantiles import estimated_quantiles
from promotide.sources.lookups import known_items
from promotide.sources.tables import Tables

# Sums and counts that are additive over any partitioning of the sales rows, and the means derived from them.
_PARTIAL_AGGREGATES = {
    "n_rows": "count(*)",
    "units": "sum(order_qty)",
    "n_quantities": "count(order_qty)",
    "units_nl": "sum(if(sales_type = 'nl', order_qty, NULL))",
    "n_quantities_nl": "count(if(sales_type = 'nl', order_qty, NULL))",
}
_FINAL_AGGREGATES = {
    "n_rows": "sum(n_rows)",
    "daily_sales": "try_divide(sum(units), sum(n_quantities))",
    "daily_sales_nl": "try_divide(sum(units_nl), sum(n_quantities_nl))",
}
PARTIAL_AGGREGATE_SCHEMA = f"{LINE_SCHEMA}, price double, " + ", ".join(
    f"{name} bigint" for name in _PARTIAL_AGGREGATES
)

# 2^14 HyperLogLog registers estimate a distinct count to within about 1%.
_DISTINCT_SKETCH_BITS = 14


def _aggregates(definitions: dict[str, str]) -> list[Column]:
    return [
        F.expr(f"{expression} AS {name}") for name, expression in definitions.items()
    ]


def _modal_price() -> Column:
    """Aggregate per-``price`` row counts to the most frequent non-null price, taking the lowest on ties."""
    return F.expr(
        "min_by(price, struct(-n_rows, price)) FILTER (WHERE price IS NOT NULL AND n_rows > 0) AS nl_price"
    )


def compute_partial_aggregates(sales: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute additive partial aggregates, plus any ``extra_aggs``, per line and after-promotion price."""
    price = F.expr("if(sales_type = 'nl', continuous_sales_price, NULL) AS price")
    return (
        sales.where(F.col(PLAN).isNotNull())
        .groupBy(*LINE, price)
        .agg(*_aggregates(_PARTIAL_AGGREGATES), *extra_aggs)
    )


def merge_partial_aggregates(partials: DataFrame) -> DataFrame:
    """Merge the partial aggregates of several batches into one row per line and price."""
    return partials.groupBy(*LINE, "price").agg(
        *[F.sum(name).alias(name) for name in _PARTIAL_AGGREGATES]
    )


def compute_aggregate_deltas(target: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the non-zero deltas to add to the ``stored`` partial aggregates so that they match ``target``."""
    negated = stored.withColumns({name: -F.col(name) for name in _PARTIAL_AGGREGATES})
    return merge_partial_aggregates(target.unionByName(negated)).where(
        " OR ".join(f"{name} != 0" for name in _PARTIAL_AGGREGATES)
    )


def summarise_lines(partials: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute each line's ``n_rows``, ``daily_sales``, ``daily_sales_nl`` and ``nl_price`` from partial aggregates."""
    return partials.groupBy(*LINE).agg(
        *_aggregates(_FINAL_AGGREGATES), _modal_price(), *extra_aggs
    )


def modal_item_prices(tables: Tables) -> DataFrame:
    """Return the most frequent after-promotion price for each shop and item with after-promotion sales."""
    return (
        tables.read("shop_sales")
        .where("sales_type = 'nl'")
        .groupBy(SHOP, ITEM, F.col("continuous_sales_price").alias("price"))
        .agg(F.count("*").alias("n_rows"))
        .groupBy(SHOP, ITEM)
        .agg(
            _modal_price(),
            F.expr("max(if(price IS NULL, 0, n_rows)) AS price_rows"),
            F.expr("sum(n_rows) AS n_rows"),
        )
    )


def modal_after_promo_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each item's most frequent after-promotion price per shop, taking the lowest on ties.

    ``price_rows`` counts the sales rows at that price and ``n_rows`` counts all after-promotion rows.
    """
    return modal_item_prices(Tables(spark, data_dir))


def daily_sales_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each line's web sales rows, overall and after the promotion, for items in the item master."""
    tables = Tables(spark, data_dir)
    return (
        tables.read("shop_sales")
        .where(F.col(PLAN).isNotNull())
        .groupBy(*LINE)
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("avg(order_qty) AS daily_sales"),
            F.expr("avg(order_qty) FILTER (WHERE sales_type = 'nl') AS daily_sales_nl"),
        )
        # Spark would push a semi join below the aggregation, where it can shuffle and sort every sales row.
        .join(known_items(tables), ITEM)
        .select(*LINE, *_FINAL_AGGREGATES)
    )


def store_sales_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average first-week sales over a country's physical stores, per item version, as a demand signal."""
    tables = Tables(spark, data_dir)
    return (
        tables.read("store_item_sales")
        .groupBy("client_id", VERSION)
        .agg(
            F.count("*").alias("n_rows"),
            F.avg("d7_qty_sales_sum").alias("store_sales_wt"),
        )
        .join(tables.read("shops"), "client_id")
        .select("client_id", VERSION, "client_cd", "n_rows", "store_sales_wt")
    )


def sales_before_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time mean sales per item version and shop, as of the version's selection cutoff.

    Sales are pre-aggregated between consecutive possible cutoffs, and versions with the same cutoff
    share the result, so the range join's rows per item are bounded by the number of cutoff dates.
    """
    tables = Tables(spark, data_dir)
    cutoff = selection_cutoff(F.col(PLAN), F.col("item_class_cd"))
    versions = (
        tables.read("item_master")
        .select(VERSION, ITEM, PLAN, cutoff.alias("cutoff_time"))
        .where("cutoff_time IS NOT NULL")
    )
    return (
        tables.read("shop_sales")
        .groupBy(
            SHOP, ITEM, next_possible_cutoff(F.col("time_index")).alias("period_end")
        )
        .agg(*_aggregates(_PARTIAL_AGGREGATES))
        .join(versions.select(ITEM, "cutoff_time").distinct(), ITEM)
        .where("period_end <= cutoff_time")
        .groupBy(SHOP, ITEM, "cutoff_time")
        .agg(*_aggregates(_FINAL_AGGREGATES))
        .join(versions, [ITEM, "cutoff_time"])
        .select(VERSION, SHOP, ITEM, PLAN, "cutoff_time", *_FINAL_AGGREGATES)
    )


def approx_sales_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile order quantities by shop and sales type, with approximate quartiles and distinct item counts."""
    sales_type = F.expr("if(sales_type IN ('wt', 'nl'), sales_type, 'other') AS kind")
    return (
        Tables(spark, data_dir)
        .read("shop_sales")
        .groupBy(SHOP, sales_type)
        .agg(
            F.count("*").alias("n_rows"),
            *moments("order_qty"),
            *estimated_quantiles("order_qty", QUARTILES),
            F.hll_sketch_estimate(F.hll_sketch_agg(ITEM, _DISTINCT_SKETCH_BITS)).alias(
                "n_items"
            ),
        )
    )
