from datetime import UTC, datetime

import pytest

from promotide import cli
from promotide.domain import Backtest
from promotide.models.forecaster import PROMOTION_MODEL
from tests.support.compare import values


def test_list_prints_jobs_with_descriptions(capsys):
    assert cli.main(["list"]) == 0
    listed_jobs = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert listed_jobs.keys() >= {
        "training_set_build",
        "promo_model_train",
        "stream_run_metrics",
    }
    assert "training_features" not in listed_jobs


def test_option_types_are_inferred_from_defaults():
    jobs = cli.find_jobs()
    args = [
        'spec={"learner": {"depth": 3}}',
        'backtest={"shops": ["DE"]}',
        "store_path=/models",
    ]
    assert cli.parse_options(jobs["promo_model_train"], args) == {
        "spec": PROMOTION_MODEL.with_settings(depth=3),
        "backtest": Backtest(shops=("DE",)),
        "store_path": "/models",
    }
    options = cli.parse_options(
        jobs["base_set_late_sales_upsert"], ["first_load_end=2022-05-01T00:00Z"]
    )
    assert options == {"first_load_end": datetime(2022, 5, 1, tzinfo=UTC)}


def test_unknown_option_error_lists_valid_options(capsys):
    with pytest.raises(SystemExit):
        cli.main(["run", "training_spine", "anywhere", "shops=DE"])
    assert "sets no option of training_spine: shop" in capsys.readouterr().err


def test_run_writes_output(spark, messy_dir, tmp_path):
    assert cli.main(["check", messy_dir]) == 0
    assert (
        cli.main(
            [
                "run",
                "training_spine",
                messy_dir,
                "shop=PL",
                "--output",
                f"{tmp_path}/out",
            ]
        )
        == 0
    )
    assert set(values(spark.read.parquet(f"{tmp_path}/out"), "wshop_cd")) == {("PL",)}
