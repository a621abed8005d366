"""What all model jobs share: their rows, computed once, and the run they report to."""

import functools
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promotide.domain import SHOP, TEST, TRAIN, Backtest
from promotide.models.forecaster import Forecaster, ModelSpec
from promotide.models.store import ModelStore, RunTags, new_run_id
from promotide.models.training_data import NotEnoughRows
from promotide.operators.errors import ERROR_METRICS, compare_predictors
from promotide.plans.evaluation import labelled_rows
from promotide.sources.memory import create_local_df
from promotide.sources.tables import Tables
from promotide.sources.workspace import checkpoint
from promotide.tasks import run_concurrently

Job = Callable[..., DataFrame]

_log = logging.getLogger(__name__)


def output_schema(schema: str) -> Callable[[Job], Job]:
    """Declare a model job's columns. Where there is nothing to learn from or to test on, it has no rows."""

    def decorate(job: Job) -> Job:
        @functools.wraps(job)
        def run(spark: SparkSession, data_dir: str, **options: object) -> DataFrame:
            no_rows = create_local_df(spark, [], schema)
            try:
                return job(spark, data_dir, **options).select(*no_rows.columns)
            except NotEnoughRows as reason:
                _log.warning(
                    "%s fitted no model and returns no rows: %s", job.__name__, reason
                )
                return no_rows

        return run

    return decorate


class Experiment:
    """The labelled rows of one model, checkpointed, and a new run in a model store."""

    def __init__(
        self,
        tables: Tables,
        spec: ModelSpec,
        backtest: Backtest,
        store_path: str | None = None,
        baselines: bool = False,
        extra_columns: Sequence[str] = (),
    ):
        self.spark, self.spec = tables.spark, spec
        columns = [*spec.inputs.names, *extra_columns]
        self.rows = checkpoint(
            labelled_rows(tables, [spec.kind], backtest, columns, baselines)
        )
        self.train, self.test = (
            self.rows.where(F.col("split") == split) for split in (TRAIN, TEST)
        )
        self.lines_per_shop = {TRAIN: {}, TEST: {}}
        for split, shop, count in self.rows.groupBy("split", SHOP).count().collect():
            self.lines_per_shop[split][shop] = count
        self.n_train, self.n_test = (
            sum(self.lines_per_shop[split].values()) for split in (TRAIN, TEST)
        )
        self.store = ModelStore(self.spark, store_path)
        self.run_id = new_run_id()
        self.tags = RunTags(
            backtest.shops,
            spec.log_target,
            filtered=backtest.dropped_lines_path is not None,
        )
        self._backtest = backtest

    def require(self, *splits: str) -> None:
        """Stop the job unless each of these splits has rows."""
        for split in splits:
            if not self.lines_per_shop[split]:
                raise NotEnoughRows(f"There are no {split} rows")

    def fit(self, uncertainty: bool = False) -> Forecaster:
        """Fit the model to the training rows. It scores exactly as it will after being saved and loaded."""
        self.require(TRAIN)
        return replace(Forecaster.fit(self.train, self.spec, uncertainty), in_bulk=True)

    def report(self, name: str, rows: DataFrame) -> DataFrame:
        """Store a table with the run, and return it as stored."""
        return self.store.write_report(self.run_id, name, rows)

    def record(
        self, model: Forecaster, errors: DataFrame, release: bool = False, **tags: bool
    ) -> None:
        """Save the model as a new version, store its errors, and log the run with its settings and tags.

        ``errors`` is keyed by shop, split, segment and predictor. In the log they are named like
        ``DE.model.test_mae`` or ``DE.baseline.test_rmse_predecessor``. Only ``release`` puts the version into service.
        """
        version, stored = run_concurrently(
            self.spark,
            [lambda: self.store.save(model), lambda: self.report("metrics", errors)],
        )
        params = {
            **asdict(model.spec),
            "version": version,
            "backtest": asdict(self._backtest),
            "fitted_on_several_shops": len(self.lines_per_shop[TRAIN]) > 1,
        }
        name = f"concat_ws('.', {SHOP}, predictor, concat_ws('_', lower(split), metric, nullif(segment, 'all')))"
        entry = (
            stored.unpivot(
                [SHOP, "split", "segment", "predictor"],
                ERROR_METRICS,
                "metric",
                "value",
            )
            .agg(
                F.expr(
                    f"map_from_entries(sort_array(collect_list(struct({name}, value)))) AS metrics"
                )
            )
            .withColumns(
                {
                    "run_id": F.lit(self.run_id).cast("long"),
                    "params_json": F.lit(json.dumps(params)),
                }
            )
        )
        tagged = replace(
            self.tags, fitted_on_all_data=model.provenance.fitted_on_all_data, **tags
        )
        self.store.log_runs(entry, model.spec.name, tagged)
        if release:
            self.store.release(model.spec.name, version)


def errors_by_shop(scored: DataFrame) -> DataFrame:
    """The errors of ``prediction`` alone, without segments, in the form that ``Experiment.record`` takes."""
    rows = scored.withColumns({"segment": F.lit("all"), "model": F.col("prediction")})
    return compare_predictors(rows, [SHOP, "split", "segment"], ["model"])
