from pathlib import Path
from unittest.mock import Mock

import pytest

from promotide.operators.joins import KeyFilter
from promotide.plans import base_set, evaluation, features, runs, uncertainty
from promotide.sources import workspace
from promotide.sources.batches import BatchTable, KeyedTable
from promotide.sources.schemas import SCHEMAS
from promotide.sources.sinks import (
    FILE_TYPES,
    export_by_shop,
    read_export,
    store_partitioned,
)
from promotide.sources.tables import Tables
from promotide.streaming.runner import upsert_stream
from tests.support.compare import assert_same_rows, values
from tests.support.tables import make_plan_item_row


def test_declared_schemas_match_files(spark, sample_dir):
    tables = Tables(spark, sample_dir)
    assert [
        problem for name in SCHEMAS for problem in tables.schema_problems(name)
    ] == []


def test_schema_validation_reports_missing_columns_and_type_mismatches(spark, tmp_path):
    spark.range(1).selectExpr("'1' AS client_id").write.parquet(
        f"{tmp_path}/shops.parquet"
    )
    assert Tables(spark, str(tmp_path)).schema_problems("shops") == [
        "shops.client_id: expected bigint, found string",
        "shops.client_cd: expected string, found no such column",
    ]


@pytest.mark.parametrize(
    ("shops", "expected"),
    [
        (None, ["D'E", "DE", "PL"]),
        ("DE", ["DE"]),
        (["D'E"], ["D'E"]),
        (("DE", "PL"), ["DE", "PL"]),
        ([], []),
    ],
)
def test_shop_filter_accepts_single_or_multiple_shops(
    spark, make_tables, shops, expected
):
    data_dir = make_tables(
        plan_items=[
            make_plan_item_row(1, shop=shop) for shop in ("DE", "DE", "PL", "D'E")
        ]
    )
    plan_items_df = Tables(spark, data_dir, shops).read_once("plan_items")
    assert [shop for (shop,) in values(plan_items_df, "wshop_cd")] == expected


def test_streaming_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="run_logs.parquet"):
        Tables(spark, str(tmp_path)).stream("run_logs")


def test_reads_tables_from_catalog(spark, messy_dir):
    file_tables = Tables(spark, messy_dir)
    spark.sql("CREATE DATABASE planning")
    file_tables.read("shop_sales").selectExpr("1 AS unrelated", "*").write.saveAsTable(
        "planning.shop_sales"
    )
    catalog_tables = Tables(spark, "catalog:planning")
    assert catalog_tables.schema_problems("shop_sales") == []
    assert_same_rows(catalog_tables.read("shop_sales"), file_tables.read("shop_sales"))
    assert (
        catalog_tables.stream("shop_sales").dtypes
        == file_tables.stream("shop_sales").dtypes
    )


def test_registered_views_support_ad_hoc_sql(spark, messy_dir):
    session = spark.newSession()
    Tables(session, messy_dir, "PL").register_views()
    assert values(
        session.sql(
            "SELECT DISTINCT client_id FROM plan_items JOIN shops ON client_cd = wshop_cd"
        )
    ) == [(2,)]


def test_overwrites_requested_partitions_even_with_empty_input(spark, tmp_path):
    def write_rows(*rows, shops=None):
        df = spark.createDataFrame(rows, "wshop_cd string, x int")
        return values(store_partitioned(df, str(tmp_path), shops=shops))

    assert write_rows(("DE", 1), ("007", 2), ("", 0), ("a/b", 9)) == [
        ("", 0),
        ("007", 2),
        ("DE", 1),
        ("a/b", 9),
    ]
    assert write_rows(("DE", 3), shops=["DE", "a/b"]) == [
        ("", 0),
        ("007", 2),
        ("DE", 3),
    ]
    assert write_rows(shops="DE") == write_rows(shops="DE") == [("", 0), ("007", 2)]
    assert write_rows(("DE", 4)) == [("DE", 4)]
    assert write_rows() == []


@pytest.mark.parametrize(
    "job",
    [
        base_set.base_set_export,
        features.training_set_export,
        features.predict_set_build,
        evaluation.reference_predictor_report,
        uncertainty.interval_report,
        runs.run_metric_tables,
    ],
)
def test_rerun_with_empty_input_removes_stale_rows(
    spark, messy_dir, empty_dir, tmp_path, job
):
    assert not job(spark, messy_dir, path=str(tmp_path)).isEmpty()
    assert job(spark, empty_dir, path=str(tmp_path)).isEmpty()


def test_shop_filter_applies_to_streams(spark, messy_dir, tmp_path):
    counts_df = (
        Tables(spark, messy_dir, "PL").stream("shop_sales").groupBy("wshop_cd").count()
    )
    assert values(
        upsert_stream(counts_df, str(tmp_path), ["wshop_cd"]), "wshop_cd"
    ) == [("PL",)]


@pytest.mark.parametrize("file_type", FILE_TYPES)
def test_export_round_trip(spark, tmp_path, file_type):
    schema = "wshop_cd string, name string, x double"
    names = [
        "mean(a,b)",
        'say "hi"',
        '"',
        " padded ",
        "two\nlines",
        "a\r\nb",
        "back\\",
        "#1",
        "grün",
        "",
        None,
    ]
    numbers = [0.1 + 0.2, 1e-300, -2.5e20, None]
    rows = [
        (shop, name, x) for shop in ("DE", "a/b=ü") for name in names for x in numbers
    ]
    df = spark.createDataFrame(rows, schema)
    export_by_shop(df, str(tmp_path), file_type)
    assert_same_rows(read_export(spark, str(tmp_path), file_type, schema), df)
    assert_same_rows(
        read_export(spark, f"{tmp_path}/shop=DE", file_type, schema),
        df.where("wshop_cd = 'DE'"),
    )


def test_export_rejects_unsupported_file_type(spark, tmp_path):
    with pytest.raises(ValueError, match="Unsupported file type 'png'"):
        export_by_shop(spark.range(1), str(tmp_path), "png")


def test_batch_append_is_idempotent_and_failed_attempts_are_ignored(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "id long")
    assert values(table.read()) == []
    spark.range(100).write.parquet(f"{tmp_path}/batch=a/attempt=stopped")
    assert table.append(spark.range(1), "a")
    assert not table.append(spark.range(5), "a")
    assert table.append(spark.range(7, 8), 2)
    assert values(table.read()) == [(0,), (7,)]
    assert values(table.read([2])) == [(7,)]
    with pytest.raises(ValueError, match="batch name"):
        table.append(spark.range(1), "../up")


def test_keyed_table_keeps_latest_row_per_key_across_snapshots(spark, tmp_path):
    def make_batch_df(version):
        return spark.range(version, version + 2).selectExpr("id", f"{version} AS x")

    table = KeyedTable(
        spark, str(tmp_path), make_batch_df(0).schema, ["id"], snapshot_every=2
    )
    for version in (8, 9, 10, 11, 12):
        assert table.upsert(make_batch_df(version), version)
    assert not table.upsert(make_batch_df(0), 12)
    assert values(table.read()) == [
        (8, 8),
        (9, 9),
        (10, 10),
        (11, 11),
        (12, 12),
        (13, 12),
    ]
    assert values(table.read(only=KeyFilter(spark.range(12, 20), ["id"]))) == [
        (12, 12),
        (13, 12),
    ]
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2
    assert (table.latest_version(), values(table.changes(11))) == (
        12,
        [(11, 11), (12, 11)],
    )
    assert table.superseded() == [f"{tmp_path}/changes/after--1"]


def session_without_checkpoints(master, configured_dir):
    session = Mock()
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf.get.return_value = configured_dir
    return session


def test_shared_dir_is_read_from_session_config():
    session = session_without_checkpoints("yarn", "hdfs:///shared")
    workspace.get_shared_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(session_without_checkpoints(master, None))
