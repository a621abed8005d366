"""Streams reach the same result however their input is cut, and wherever they are stopped."""

from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from promotide.plans import requests_sql, runs_sql
from promotide.sources.batches import BatchTable
from promotide.streaming import jobs, jobs_sql
from tests.support.compare import assert_matches_sql, values
from tests.support.messy import generate_messy_rows
from tests.support.tables import (
    SHOPS,
    add_file,
    make_run_log_row,
    make_plan_item_row,
    make_request_row,
    make_sale_row,
    target,
)

STREAMING_JOBS = {
    jobs.stream_sales_aggregates: ("shop_sales", jobs_sql.SALES_AGGREGATES),
    jobs.stream_request_features: (
        "forecast_requests",
        requests_sql.REQUEST_FEATURES_RANKED_PER_REQUEST,
    ),
    jobs.stream_interval_monitor: ("model_outputs", jobs_sql.INTERVAL_MONITOR),
    jobs.stream_run_metrics: ("run_logs", runs_sql.RUN_METRICS_MERGED),
    jobs.stream_promo_progress: ("shop_sales", jobs_sql.PROMO_PROGRESS),
}


@pytest.mark.parametrize("job", STREAMING_JOBS, ids=lambda job: job.__name__)
def test_stream_resumes_without_losing_or_repeating_rows(
    spark, make_tables, tmp_path, monkeypatch, job
):
    table, sql = STREAMING_JOBS[job]
    rows = generate_messy_rows(seed=2)
    arriving = rows.pop(table)
    data_dir = make_tables(**rows, **{table: arriving[0::3]})

    def run():
        return job(spark, data_dir, path=str(tmp_path), files_per_batch=1)

    assert assert_matches_sql(run(), sql, data_dir) > 0

    add_file(data_dir, table, arriving[1::3])
    add_file(data_dir, table, arriving[2::3])
    append = BatchTable.append

    def stop_after_storing(*arguments):
        append(*arguments)
        raise InterruptedError("stopped before Spark recorded the batch")

    with monkeypatch.context() as patched:
        patched.setattr(BatchTable, "append", stop_after_storing)
        with pytest.raises(StreamingQueryException, match="stopped before"):
            run()

    assert_matches_sql(run(), sql, data_dir)
    assert_matches_sql(run(), sql, data_dir)


def test_local_state_is_sized_by_cores_and_the_session_keeps_its_setting(
    spark, messy_dir, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "5000")
    jobs.stream_sales_aggregates(session, messy_dir, path=str(tmp_path))
    assert (
        len(list((tmp_path / "checkpoint/state/0").glob("[0-9]*")))
        == spark.sparkContext.defaultParallelism
    )
    assert session.conf.get("spark.sql.shuffle.partitions") == "5000"
    assert (
        "RocksDBStateStoreProvider" in (tmp_path / "checkpoint/offsets/0").read_text()
    )


@pytest.fixture
def arriving(spark, make_tables, tmp_path):
    """Start a job over some fixed tables, and give a function that feeds it one more file."""

    def start(job, table, **fixed):
        data_dir = make_tables(**fixed)

        def feed(*rows):
            add_file(data_dir, table, rows)
            return job(spark, data_dir, path=str(tmp_path))

        return feed

    return start


def test_late_sales_change_the_usual_price(arriving):
    feed = arriving(jobs.stream_sales_aggregates, "shop_sales")
    last_day = date(2020, 3, 1)
    promoted = make_sale_row(1, 9.0, 9, sales_type="wt", time_index=last_day)
    first = feed(
        make_sale_row(1, 5.0, 2),
        make_sale_row(1, 5.0, 4),
        make_sale_row(1, 0.0, None),
        promoted,
    )
    assert values(first) == [("DE", 1, 2001, 4, last_day, 5, 3, 5)]
    assert values(feed(make_sale_row(1, -0.0, -3), make_sale_row(1, plan=None))) == [
        ("DE", 1, 2001, 5, last_day, 3, 1, 0)
    ]


def test_a_late_return_moves_the_day_on_which_the_plan_was_reached(arriving):
    def sold(units, day):
        return make_sale_row(
            1, units=units, sales_type="wt", time_index=date(2020, 2, day)
        )

    feed = arriving(
        jobs.stream_promo_progress,
        "shop_sales",
        plan_items=[make_plan_item_row(1, promo_qty=10)] * 2,
    )
    columns = ["units", "sold_share", "reached_on"]
    assert values(feed(sold(5, 2), sold(5, 2), sold(4, 9)), *columns) == [
        (14, 1.4, date(2020, 2, 2))
    ]
    assert values(feed(sold(-1, 1)), *columns) == [(13, 1.3, date(2020, 2, 9))]


def test_an_older_entry_adds_metrics_but_overwrites_none(arriving):
    feed = arriving(jobs.stream_run_metrics, "run_logs")
    newer = make_run_log_row(1, 7, '{"a": 2, "b": "3"}', day=2)
    assert values(feed(newer)) == [(7, "a", 2, 1, 1)]
    assert values(feed(newer, make_run_log_row(2, 7, '{"a": 1, "b": 4}'))) == [
        (7, "a", 2, 1, 2),
        (7, "b", 4, 2, 1),
    ]


def test_a_resent_request_is_answered_once_and_on_its_own(arriving):
    lines = [(1, 1901), (2, 2001), (3, 2101)]
    past = {
        "plan_items": [make_plan_item_row(*line) for line in lines],
        "sales_targets": [target(item, 100.0 * item, plan) for item, plan in lines],
    }
    feed = arriving(
        jobs.stream_request_features, "forecast_requests", shops=SHOPS, **past
    )
    first = make_request_row(1, lines[::2])
    feed(first, make_request_row(2, lines[1:2]))
    assert values(
        feed(first, make_request_row(3)), "request_id", "decay_50_wt_avg_sum_sales"
    ) == [(1, 233), (2, 200)]
