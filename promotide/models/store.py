"""File-based registry of versioned models and the runs that produced them.

models/<name>/<version>/   point model, uncertainty model and manifest
models/<name>/releases/    one numbered marker file per release, recording the released version
runs/<run_id>/<table>/     report tables for a run
run_logs.parquet/          one entry per run, in the schema expected by the run log jobs
"""

import json
import secrets
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.ml.regression import GBTRegressionModel, RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promotide.domain import SHOP
from promotide.models.boosting import TreeEnsemble
from promotide.models.ensemble import MemberEnsemble
from promotide.models.forecaster import Forecaster, ModelSpec, Provenance
from promotide.models.inputs import Encoder
from promotide.models.linear import LinearModel
from promotide.sources import files
from promotide.sources.sinks import store_new, store_partitioned
from promotide.sources.workspace import new_scratch_path
from promotide.tasks import run_concurrently

_MANIFEST = "manifest.json"


@dataclass(frozen=True)
class RunTags:
    """Searchable tags attached to a run."""

    shops: Sequence[str]
    log_target: bool = True
    tuned: bool = False
    fitted_on_all_data: bool = False
    filtered: bool = False

    def as_text(self) -> dict[str, str]:
        return {
            SHOP: ",".join(self.shops),
            "tuned": str(self.tuned),
            "log_transform_target": str(self.log_target),
            "fitted_on_all_data": str(self.fitted_on_all_data),
            "filtered": str(self.filtered),
        }


def new_run_id() -> int:
    """Generate a random run ID, leaving headroom for the consecutive IDs of a sweep."""
    return secrets.randbits(62)


class ModelStore:
    """Model registry rooted at ``path``, which defaults to a new shared scratch directory."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = path or new_scratch_path(spark, "model_store")

    def versions(self, name: str) -> list[int]:
        """List a model's committed versions (those with a manifest), oldest first."""
        manifest_paths = files.glob(
            self.spark, f"{self.path}/models/{name}/*/{_MANIFEST}"
        )
        return sorted(int(path.split("/")[-2]) for path in manifest_paths)

    def save(self, forecaster: Forecaster) -> int:
        """Save a model as its next version without releasing it. The manifest is written last as a commit marker."""
        version = self._last_number(f"{self.path}/models/{forecaster.spec.name}") + 1
        model_dir = f"{self.path}/models/{forecaster.spec.name}/{version}"
        point_model = forecaster.point_model
        ensemble = forecaster.ensemble
        manifest = {
            "spec": asdict(forecaster.spec),
            "provenance": asdict(forecaster.provenance),
            "categories": forecaster.encoder.categories,
        }
        save_tasks = []
        if isinstance(point_model, LinearModel):
            manifest["coefficients"] = point_model.coefficients
        else:
            manifest["point_intercept"] = point_model.intercept
            save_tasks.append(
                partial(point_model.trees.save, f"{model_dir}/point_model")
            )
        if ensemble:
            manifest["ensemble_intercept"] = ensemble.intercept
            save_tasks.append(partial(ensemble.forest.save, f"{model_dir}/ensemble"))
        run_concurrently(self.spark, save_tasks)
        files.create_text_file(
            self.spark, f"{model_dir}/{_MANIFEST}", json.dumps(manifest, indent=2)
        )
        return version

    def load(self, name: str, version: int | None = None) -> Forecaster:
        """Load a model version, defaulting to the latest."""
        model_dir = f"{self.path}/models/{name}/{self._existing(name, version)}"
        manifest = json.loads(files.read_text(self.spark, f"{model_dir}/{_MANIFEST}"))
        spec = ModelSpec.from_dict(manifest["spec"])
        ensemble = None
        if "coefficients" in manifest:
            point_model = LinearModel(tuple(manifest["coefficients"]))
        else:
            point_model = TreeEnsemble(
                manifest["point_intercept"],
                GBTRegressionModel.load(f"{model_dir}/point_model"),
            )
        if "ensemble_intercept" in manifest:
            forest = RandomForestRegressionModel.load(f"{model_dir}/ensemble")
            ensemble = MemberEnsemble(manifest["ensemble_intercept"], forest)
        encoder = Encoder(spec.inputs, manifest["categories"])
        return Forecaster(
            spec,
            encoder,
            Provenance(**manifest["provenance"]),
            point_model,
            ensemble,
            in_bulk=True,
        )

    def load_for_test(
        self, name: str, first_test_plan: int, version: int | None = None
    ) -> Forecaster:
        """Load a version (latest by default), raising on data leakage from ``first_test_plan`` or later plans."""
        model = self.load(name, version)
        if model.provenance.last_seen_plan >= first_test_plan:
            raise ValueError(
                f"Version {self._existing(name, version)} of the model {name!r} has seen targets up to plan "
                f"{model.provenance.last_seen_plan} and cannot be tested from {first_test_plan}; choose another version"
            )
        return model

    def release(self, name: str, version: int) -> None:
        """Promote a version to production, preserving release history. Release an earlier version to roll back."""
        version = self._existing(name, version)
        releases_dir = f"{self.path}/models/{name}/releases"
        files.create_text_file(
            self.spark,
            f"{releases_dir}/{self._last_number(releases_dir) + 1}-version-{version}",
        )

    def released_version(self, name: str) -> int:
        """Return the currently released version number."""
        releases_dir = f"{self.path}/models/{name}/releases"
        markers = files.glob(
            self.spark, f"{releases_dir}/{self._last_number(releases_dir)}-version-*"
        )
        if not markers:
            raise FileNotFoundError(
                f"No version of the model {name!r} is released at {self.path}"
            )
        return int(markers[-1].rsplit("-", 1)[1])

    def load_released(self, name: str) -> Forecaster:
        """Load the currently released version."""
        return self.load(name, self.released_version(name))

    def _existing(self, name: str, version: int | None) -> int:
        versions = self.versions(name)
        if not versions or version not in (None, *versions):
            description = (
                "model" if version is None else f"version {version} of the model"
            )
            raise FileNotFoundError(
                f"No {description} {name!r} is stored at {self.path}"
            )
        return version or versions[-1]

    def _last_number(self, directory: str) -> int:
        names = [
            path.rsplit("/", 1)[1]
            for path in files.glob(self.spark, f"{directory}/[0-9]*")
        ]
        return max((int(name.split("-")[0]) for name in names), default=0)

    def write_report(self, run_id: int, name: str, df: DataFrame) -> DataFrame:
        """Write a run's report, partitioned by shop if that column exists, and return the stored table."""
        write_table = store_partitioned if SHOP in df.columns else store_new
        return write_table(df, f"{self.path}/runs/{run_id}/{name}")

    def log_runs(self, runs_df: DataFrame, name: str, tags: RunTags) -> None:
        """Append one log entry per row of ``runs_df``, which needs ``run_id``, ``params_json`` and a ``metrics`` map."""
        entries_df = runs_df.select(
            F.col("run_id").alias("entry_id"),
            "run_id",
            F.current_timestamp().alias("logged_at"),
            F.lit(name).alias("run_name"),
            F.struct(
                *[F.lit(value).alias(tag) for tag, value in tags.as_text().items()]
            ).alias("tags"),
            F.to_json("metrics").alias("metrics_json"),
            "params_json",
        )
        entries_df.write.mode("append").parquet(f"{self.path}/run_logs.parquet")
