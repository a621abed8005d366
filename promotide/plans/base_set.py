"""The base set: the full sales history aggregated to one row per historical line, partitioned by shop.

Forecast requests are served from it, so they never scan the raw sales.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from promotide.domain import ITEM, LINE, LINE_SCHEMA, PLAN, SHOP, VERSION
from promotide.functions.codes import own_brand_flag, promotion_number
from promotide.operators.joins import KeyFilter
from promotide.plans.sales import (
    PARTIAL_AGGREGATE_SCHEMA,
    merge_partial_aggregates,
    compute_aggregate_deltas,
    store_sales_means,
    summarise_lines,
    compute_partial_aggregates,
)
from promotide.sources import files, lookups
from promotide.sources.batches import BatchTable
from promotide.sources.sinks import read_partitioned, store_partitioned
from promotide.sources.tables import Shops, Tables, filter_by_shops
from promotide.sources.workspace import checkpoint, new_scratch_path

BASE_SET_SCHEMA = f"""
    {LINE_SCHEMA}, mdm_item_name string, brand_type_cd string, wt_promo_type int,
    item_name_embeddings_0 double, item_name_embeddings_1 double, item_name_embeddings_2 double,
    num_promo int, promo_date int, sales_wt double, sales_nl double, store_sales_wt double,
    daily_sales double, daily_sales_nl double, wt_price double, nl_price double"""

_WEB_SALES = ["daily_sales", "daily_sales_nl", "nl_price"]
_HISTORY = "history"

INITIAL_LOAD_END = datetime(2023, 1, 1, tzinfo=UTC)


def get_historical_lines(tables: Tables) -> DataFrame:
    """Return the promoted lines of known shops, with their sales targets and encoded brand and promotion types."""
    targets_df = (
        lookups.line_targets(tables)
        .where("promoted")
        .selectExpr(*LINE, "target_wt AS sales_wt", "target_nl AS sales_nl")
    )
    return (
        tables.read_once("plan_items")
        .join(lookups.clients(tables), SHOP, "left_semi")
        .join(targets_df, LINE)
        .withColumns(
            {
                "brand_type_cd": own_brand_flag(),
                "wt_promo_type": promotion_number("sale_promo_type_cd"),
            }
        )
    )


def _web_sales(partial_aggs_df: DataFrame, tables: Tables) -> DataFrame:
    """Compute web sales metrics per line. Daily means are null for items missing from the item master."""
    return (
        summarise_lines(partial_aggs_df)
        .join(
            lookups.known_items(tables).withColumn("known", F.lit(True)), ITEM, "left"
        )
        .selectExpr(
            *LINE,
            "if(known, daily_sales, NULL) AS daily_sales",
            "if(known, daily_sales_nl, NULL) AS daily_sales_nl",
            "nl_price",
        )
    )


def _item_version_attributes(tables: Tables) -> DataFrame:
    """Return each item version's name embeddings and ``store_sales``, an array with at most one mean per client."""
    store_sales_df = store_sales_means(tables.spark, tables.data_dir).withColumnRenamed(
        "client_cd", SHOP
    )
    version_sales_df = (
        filter_by_shops(store_sales_df, tables.shops)
        .groupBy(VERSION)
        .agg(F.collect_list(F.struct(SHOP, "store_sales_wt")).alias("store_sales"))
    )
    embeddings_df = lookups.with_embeddings(
        tables.read("item_master").select(VERSION).distinct(), tables
    )
    return embeddings_df.join(version_sales_df, VERSION, "full")


class BaseSet:
    """The base set, stored as plain Parquet partitioned by shop.

    It is either fully rebuilt from all sales (``export``) or updated incrementally from batches of new
    sales (``load_history``, then ``apply_delivery`` or ``catch_up``). Incremental mode stores each batch's
    additive partial aggregates alongside the data, so means and usual prices stay exact without rescanning
    old sales. It also partitions each shop by plan, so a batch rewrites only the affected partitions.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._schema = StructType.fromDDL(BASE_SET_SCHEMA)
        self._tallies = BatchTable(spark, f"{path}/_tallies", PARTIAL_AGGREGATE_SCHEMA)
        self._staged = BatchTable(spark, f"{path}/_staged", BASE_SET_SCHEMA)

    def read(self, shop: str | None = None) -> DataFrame:
        """Read all shops or a single shop. Raises ``FileNotFoundError`` if the requested data is not stored."""
        if not files.exists(self.spark, self.path):
            raise FileNotFoundError(
                f"No base set is stored at {self.path}; export it first"
            )
        df = filter_by_shops(
            read_partitioned(self.spark, self.path, self._schema, self._folders()), shop
        )
        if shop is not None and df.isEmpty():
            raise FileNotFoundError(
                f"No base set is stored for shop {shop!r} at {self.path}; export it first"
            )
        return df

    def export(self, tables: Tables) -> None:
        """Rebuild the shops covered by ``tables`` from their full sales history, leaving other shops unchanged."""
        self._write(tables, compute_partial_aggregates(tables.read("shop_sales")))

    def has_history(self) -> bool:
        """Return whether the initial load is complete, so incremental batches can be applied."""
        return files.exists(self.spark, self._marker(_HISTORY))

    def load_history(self, tables: Tables, sales: DataFrame) -> None:
        """Run the initial load from ``sales``, enabling incremental updates. No-op if already loaded."""
        if self.has_history():
            return
        if (
            files.glob(self.spark, f"{self.path}/{SHOP}=*")
            and PLAN not in self._folders()
        ):
            raise FileExistsError(
                f"{self.path} holds an exported base set; one that takes deliveries needs a new path"
            )
        self._tallies.append(compute_partial_aggregates(sales), _HISTORY)
        self._write(tables, self._tallies.read([_HISTORY]))
        self._mark_applied(_HISTORY)

    def apply_delivery(self, tables: Tables, sales: DataFrame, name: str) -> None:
        """Update the lines affected by ``sales``. Each batch ``name`` is applied exactly once, even across failures."""
        self._apply_pending(tables)
        self._tallies.append(compute_partial_aggregates(sales), name)
        self._apply_pending(tables)

    def catch_up(self, tables: Tables) -> None:
        """Reconcile the loaded batches with the sales table by content alone, and apply the delta as a new batch.

        This scans all sales, so it also picks up backdated, corrected and deleted rows.
        """
        self._apply_pending(tables)
        deltas_df = checkpoint(
            compute_aggregate_deltas(
                compute_partial_aggregates(tables.read("shop_sales")),
                self._tallies.read(),
            )
        )
        if not deltas_df.isEmpty():
            self._tallies.append(deltas_df, f"catch-up-{len(self._tallies.batches())}")
            self._apply_pending(tables)

    def delivered_rows(self) -> DataFrame:
        """Count each line's sales rows ingested since the initial load, as ``new_rows``."""
        incremental_df = self._tallies.read(self._tallies.batches().keys() - {_HISTORY})
        return incremental_df.groupBy(*LINE).agg(F.sum("n_rows").alias("new_rows"))

    def _folders(self) -> list[str]:
        return [SHOP, PLAN] if files.exists(self.spark, self._tallies.path) else [SHOP]

    def _write(self, tables: Tables, partial_aggs_df: DataFrame) -> None:
        matching_store_sales = F.filter(
            "store_sales", lambda entry: entry[SHOP] == F.col(SHOP)
        )
        df = (
            get_historical_lines(tables)
            .join(_web_sales(partial_aggs_df, tables), LINE, "left")
            # Rows are wide at this point, so join all version-level attributes in a single shuffle.
            .join(_item_version_attributes(tables), VERSION, "left")
            .withColumn(
                "store_sales_wt",
                F.explode_outer(matching_store_sales["store_sales_wt"]),
            )
        )
        self._store(df.select(*self._schema.names), tables.shops)

    def _store(self, df: DataFrame, shops: Shops) -> None:
        partition_cols = self._folders()
        store_partitioned(
            df.hint("rebalance", *partition_cols) if PLAN in partition_cols else df,
            self.path,
            partition_cols,
            shops,
        )

    def _merged_with(self, tables: Tables, name: str) -> DataFrame:
        """Return the rows of the (shop, plan) partitions affected by a batch, with the batch's lines recomputed."""
        batch_df = self._tallies.read([name])
        updates_df = _web_sales(
            merge_partial_aggregates(
                self._tallies.read().transform(KeyFilter(batch_df, LINE))
            ),
            tables,
        )
        return (
            self.read()
            .transform(KeyFilter(batch_df, [PLAN, SHOP]))
            .join(
                updates_df.select(*LINE, F.struct(*_WEB_SALES).alias("fresh")),
                LINE,
                "left",
            )
            .withColumns(
                {
                    column: F.expr(f"if(fresh IS NULL, {column}, fresh.{column})")
                    for column in _WEB_SALES
                }
            )
            .select(*self._schema.names)
        )

    def _apply_pending(self, tables: Tables) -> None:
        """Apply all pending batches.

        Partition overwrites are not atomic, so the data is staged first and the write is replayed after a failure.
        """
        if not self.has_history():
            raise FileNotFoundError(
                f"The base set at {self.path} has no sales history to add deliveries to"
            )
        applied_batches = {
            marker.rsplit("/", 1)[1]
            for marker in files.glob(self.spark, self._marker("*"))
        }
        for name in self._tallies.batches().keys() - applied_batches:
            if not self._staged.batches(name):
                self._staged.append(self._merged_with(tables, name), name)
            self._store(self._staged.read([name]), shops=[])
            self._mark_applied(name)

    def _marker(self, name: str) -> str:
        return f"{self.path}/_applied/{name}"

    def _mark_applied(self, name: str) -> None:
        files.create_text_file(self.spark, self._marker(name))


def base_set_export(
    spark: SparkSession,
    data_dir: str,
    *,
    shop: str | None = None,
    path: str | None = None,
) -> DataFrame:
    """Build and write the base set for all shops, or overwrite a single shop, and return the stored rows."""
    base_set = BaseSet(spark, path or new_scratch_path(spark, "base_set"))
    base_set.export(Tables(spark, data_dir, shop))
    return filter_by_shops(base_set.read(), shop)


def open_base_set(tables: Tables, path: str | None) -> BaseSet:
    """Open the base set at ``path``. If no path is given, first export one to the shared scratch directory."""
    base_set = BaseSet(tables.spark, path or new_scratch_path(tables.spark, "base_set"))
    if path is None:
        base_set.export(tables)
    return base_set


def base_set_late_sales_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    first_load_end: datetime = INITIAL_LOAD_END,
    path: str | None = None,
) -> DataFrame:
    """Build the base set from sales loaded before ``first_load_end``, then upsert the late-arriving sales.

    The result matches a full export, even if the sales change between runs on the same ``path``.
    ``new_rows`` counts each line's sales rows that arrived after the initial load.
    """
    tables = Tables(spark, data_dir)
    sales_df = tables.read("shop_sales")
    base_set = BaseSet(spark, path or new_scratch_path(spark, "base_set"))
    if base_set.has_history():
        base_set.catch_up(tables)
    else:
        base_set.load_history(
            tables, sales_df.where(F.col("loaded_at") < first_load_end)
        )
        base_set.apply_delivery(
            tables,
            sales_df.where(F.col("loaded_at") >= first_load_end),
            "first-arrivals",
        )
    return (
        base_set.read()
        .join(base_set.delivered_rows(), LINE, "left")
        .fillna({"new_rows": 0})
    )
