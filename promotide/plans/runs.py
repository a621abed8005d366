"""Training run logs: flatten nested metrics, merge them per run, and search and export the results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from promotide.domain import SHOP
from promotide.functions.json_leaves import with_numeric_leaves
from promotide.operators.joins import KeyFilter
from promotide.operators.ordering import with_global_row_number
from promotide.sources.batches import BatchTable, KeyedTable
from promotide.sources.sinks import export_by_shop, read_export
from promotide.sources.tables import Tables
from promotide.sources.workspace import checkpoint, new_scratch_path

RUN_METRIC_KEYS = ["run_id", "metric"]
PREDICTORS = ["expected_value", "baseline", "manager", "model"]

_ENTRY_METRICS_SCHEMA = (
    "entry_id bigint, metric string, run_id bigint, value double, logged_at timestamp"
)
_RUN_METRICS_SCHEMA = (
    "run_id bigint, metric string, value double, entry_id bigint, versions bigint"
)
_COMPARISON_SCHEMA = "run_id bigint, wshop_cd string, metric string, " + ", ".join(
    f"{predictor} double" for predictor in PREDICTORS
)


def flatten_entry_metrics(entries: DataFrame) -> DataFrame:
    """Flatten ``metrics_json`` to one row per log entry and numeric leaf. Supports batch and streaming input."""
    return (
        with_numeric_leaves(entries, "metrics_json")
        .selectExpr("*", "inline_outer(leaves) AS (metric, value)")
        .where("metric IS NOT NULL")
        .select("entry_id", "metric", "run_id", "value", "logged_at")
    )


def get_latest_metrics(metrics: DataFrame) -> DataFrame:
    """Return the latest value per run and metric; ``versions`` counts the entries that logged the metric."""
    return (
        metrics.groupBy(*RUN_METRIC_KEYS)
        .agg(
            F.expr("max(struct(logged_at, entry_id, value)) AS latest"),
            F.expr("count(*) AS versions"),
        )
        .select(*RUN_METRIC_KEYS, "latest.value", "latest.entry_id", "versions")
    )


class MetricStore:
    """Stored metrics: the ``log`` of every entry's values and the ``current`` value per run and metric."""

    def __init__(self, spark: SparkSession, path: str):
        self.log = BatchTable(spark, f"{path}/log", _ENTRY_METRICS_SCHEMA)
        self.current = KeyedTable(
            spark,
            f"{path}/current",
            StructType.fromDDL(_RUN_METRICS_SCHEMA),
            RUN_METRIC_KEYS,
        )

    def append(self, entries: DataFrame) -> None:
        """Append the metrics of entries that aren't in the log yet. ``entries`` must already be deduplicated."""
        batch_count = len(self.log.batches())
        if batch_count:
            entries = entries.join(
                self.log.read().select("entry_id").distinct(), "entry_id", "left_anti"
            )
        self.log.append(flatten_entry_metrics(entries), batch_count)

    def merge(self) -> None:
        """Upsert pending log batches into ``current``, recomputing only the runs that have new entries."""
        last_merged_batch = self.current.latest_version()
        pending_batches = [
            batch for batch in map(int, self.log.batches()) if batch > last_merged_batch
        ]
        if not pending_batches:
            return
        metrics = self.log.read()
        if last_merged_batch >= 0:
            metrics = metrics.transform(
                KeyFilter(self.log.read(pending_batches), ["run_id"])
            )
        self.current.upsert(get_latest_metrics(metrics), max(pending_batches))


def _load_metric_store(
    spark: SparkSession, data_dir: str, path: str | None
) -> MetricStore:
    store = MetricStore(spark, path or new_scratch_path(spark, "run_metrics"))
    store.append(Tables(spark, data_dir).read_once("run_logs"))
    return store


def run_metrics_flatten(
    spark: SparkSession, data_dir: str, *, path: str | None = None
) -> DataFrame:
    """Append the flattened metrics of new log entries to a long-format table, and return that table.

    A metric is a number at any depth, named by its path, e.g. ``DE.model.test_mae``. Malformed JSON yields no rows.
    """
    return _load_metric_store(spark, data_dir, path).log.read().drop("logged_at")


def run_metrics_merge(
    spark: SparkSession, data_dir: str, *, path: str | None = None
) -> DataFrame:
    """Upsert each run's latest metrics into a stored table. Later entries add metrics or overwrite earlier values."""
    store = _load_metric_store(spark, data_dir, path)
    store.merge()
    return store.current.read()


def run_search(
    spark: SparkSession,
    data_dir: str,
    *,
    shop: str = "DE",
    tuned: bool = False,
    max_mae: float = 1316,
    max_rmse: float = 3200,
) -> DataFrame:
    """Find the runs tagged with exactly this shop whose test errors are within the thresholds, newest first.

    Runs are filtered by tag first, so metrics are parsed only for the matching runs.
    """
    tables = Tables(spark, data_dir)
    tag_struct = "struct(run_name, tags.wshop_cd, tags.tuned)"
    runs = checkpoint(
        tables.read("run_logs")
        .groupBy("run_id")
        .agg(
            F.expr("min(logged_at) AS created_at"),
            F.expr(
                f"max_by({tag_struct}, struct(logged_at, entry_id)) FILTER (WHERE tags IS NOT NULL) AS latest"
            ),
        )
        .where(
            (F.col("latest.wshop_cd") == shop) & (F.col("latest.tuned") == str(tuned))
        )
    )
    entries = (
        tables.read("run_logs")
        .join(runs, "run_id", "left_semi")
        .dropDuplicates(["entry_id"])
    )
    # Older single-shop runs log their metrics without the shop prefix.
    metric_aliases = {
        metric: [f"model.{metric}", f"{shop}.model.{metric}"]
        for metric in ("test_mae", "test_rmse")
    }
    is_error_metric = F.col("metric").isin(
        [name for aliases in metric_aliases.values() for name in aliases]
    )
    error_columns = [
        F.coalesce(
            *[
                F.max(F.when(F.col("metric") == name, F.col("value")))
                for name in aliases
            ]
        ).alias(metric)
        for metric, aliases in metric_aliases.items()
    ]
    matches = (
        get_latest_metrics(flatten_entry_metrics(entries).where(is_error_metric))
        .groupBy("run_id")
        .agg(*error_columns)
        .where((F.col("test_mae") <= max_mae) & (F.col("test_rmse") <= max_rmse))
        .join(runs, "run_id")
    )
    ranked = with_global_row_number(
        checkpoint(matches), [F.desc("created_at"), "run_id"], first=1
    )
    return ranked.select(
        "run_id", "position", "latest.run_name", "created_at", *metric_aliases
    )


def run_metric_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    file_type: str = "csv",
    path: str | None = None,
) -> DataFrame:
    """Export each run's latest metrics, pivoted by predictor and partitioned by shop, and read them back."""
    pattern = rf"\A[^.]+\.({'|'.join(PREDICTORS)})\.[^.]+\z"
    metrics = flatten_entry_metrics(
        Tables(spark, data_dir).read_once("run_logs")
    ).where(F.col("metric").rlike(pattern))
    name_parts = F.split("metric", r"\.")
    comparison = (
        metrics.withColumns(
            {SHOP: name_parts[0], "predictor": name_parts[1], "metric": name_parts[2]}
        )
        .groupBy("run_id", SHOP, "metric")
        .agg(
            *[
                F.expr(
                    f"max_by(value, struct(logged_at, entry_id)) FILTER (WHERE predictor = '{name}') AS {name}"
                )
                for name in PREDICTORS
            ]
        )
    )
    path = path or new_scratch_path(spark, "run_metric_tables")
    export_by_shop(comparison, path, file_type)
    return read_export(spark, path, file_type, _COMPARISON_SCHEMA)
