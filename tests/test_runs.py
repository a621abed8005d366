"""Tests for merging and exporting run metrics."""

import pytest

from promotide.plans import runs
from tests.support.compare import values
from tests.support.tables import add_file, make_run_log_row


def test_merge_is_idempotent_and_late_entries_do_not_overwrite(
    spark, make_tables, tmp_path
):
    data_dir = make_tables(
        run_logs=[
            make_run_log_row(5, 1, '{"a": 2, "b": null}', day=2),
            make_run_log_row(6, 2, '{"a": 9}'),
        ]
    )

    def merge_metrics():
        return values(runs.run_metrics_merge(spark, data_dir, path=str(tmp_path)))

    assert merge_metrics() == merge_metrics() == [(1, "a", 2, 5, 1), (2, "a", 9, 6, 1)]
    add_file(
        data_dir, "run_logs", [make_run_log_row(7, 1, '{"a": 1, "b": 3}', day=1)] * 2
    )
    assert runs.run_metrics_flatten(spark, data_dir, path=str(tmp_path)).count() == 4
    assert merge_metrics() == [(1, "a", 2, 5, 2), (1, "b", 3, 7, 1), (2, "a", 9, 6, 1)]


def test_metric_tables_are_exported_as_csv_with_header(spark, make_tables, tmp_path):
    data_dir = make_tables(
        run_logs=[make_run_log_row(1, 1, '{"DE": {"model": {"mean(mae,rmse)": 1.5}}}')]
    )
    runs.run_metric_tables(spark, data_dir, path=str(tmp_path))
    [csv_path] = (tmp_path / "shop=DE").glob("*.csv")
    assert csv_path.read_text().splitlines() == [
        "run_id,wshop_cd,metric,expected_value,baseline,manager,model",
        '1,DE,"mean(mae,rmse)",,,,1.5',
    ]
    with pytest.raises(ValueError, match="Unsupported file type"):
        runs.run_metric_tables(spark, data_dir, file_type="xlsx")
