"""Tests for the end-to-end corpus pipeline and the utilities shared by all corpus operators."""

import pickletools
from pathlib import Path

import pandas as pd
from pyspark import cloudpickle

import corpus_pipeline
from promotide.cli import main
from promotide.llm import queries
from promotide.llm.compact_windows import Passages
from promotide.llm.staging import scratch_tables
from promotide.sources.memory import create_local_df
from tests.llm.corpora import (
    collect_and_check_passthrough,
    replace_words,
    create_corpus_df,
    document_keys,
    make_documents,
    edge_case_rows,
    random_text,
    same_rows,
)


def write_corpus(spark, data_dir, rows, labels, items):
    create_corpus_df(spark, rows, "size", "copy", "kept").write.parquet(
        f"{data_dir}/documents.parquet"
    )
    create_local_df(spark, labels, "doc_id bigint, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    create_local_df(spark, items, "item_id bigint, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    clean = make_documents(*(random_text(60 + seed, seed) for seed in range(200)))
    clean = [
        row | {"source": "books"} if row["doc_id"] % 10 == 0 else row for row in clean
    ]
    # Deliberately corrupt these texts so they fail the quality filter.
    low_quality = make_documents(
        *(
            random_text(60 + 5 * seed, 300 + seed).replace(" ", "$$$ ")
            for seed in range(40)
        ),
        first=300,
    )
    duplicates = make_documents(
        clean[3]["text"], replace_words(clean[150]["text"], 70), first=400
    )
    contaminated = make_documents(
        f"{random_text(100, 500)} {random_text(20, 501)}", first=500
    )
    labels = [
        {"doc_id": row["doc_id"], "quality": int(row in clean)}
        for row in [*clean, *low_quality][::2]
    ]
    rows = [*clean, *low_quality, *duplicates, *contaminated, *edge_case_rows()]
    data_dir = write_corpus(
        spark, tmp_path, rows, labels, [{"item_id": 1, "text": random_text(20, 501)}]
    )

    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES:
        result_df = stage(spark, docs_df, data_dir)
        assert name == "sharding" or result_df.dtypes == docs_df.dtypes
        result_df.write.parquet(f"{data_dir}/{name}")
        docs_df = spark.read.parquet(f"{data_dir}/{name}")
        stage_outputs.append(collect_and_check_passthrough(result_df))
    filtered, deduplicated, decontaminated, mixed, sharded = stage_outputs

    valid_edge_cases = [
        row for row in edge_case_rows() if len(set((row["text"] or "").split())) >= 50
    ]
    assert same_rows(
        document_keys(filtered),
        document_keys([*clean, *duplicates, *contaminated, *valid_edge_cases]),
    )
    valid_edge_cases = [row for row in valid_edge_cases if row["doc_id"] != 1009]
    assert same_rows(
        document_keys(deduplicated),
        document_keys([*clean, *contaminated, *valid_edge_cases]),
    )
    assert same_rows(
        document_keys(decontaminated), document_keys([*clean, *valid_edge_cases])
    )
    assert set(document_keys(mixed)) < set(document_keys(decontaminated))
    assert sum(row["source"] == "books" for row in mixed) > 2 * 20
    sorted_rows = sorted(sharded, key=lambda row: (row["shard"], row["slot"]))
    assert document_keys(sorted_rows) == document_keys(mixed)


def test_downstream_stages_handle_edge_case_rows_in_isolation(spark, tmp_path):
    data_dir = write_corpus(
        spark,
        tmp_path,
        edge_case_rows(),
        [],
        [{"item_id": None, "text": "One"}, {"item_id": 1}],
    )
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    input_keys = document_keys(edge_case_rows())
    deduplicated, decontaminated, mixed, sharded = (
        collect_and_check_passthrough(stage(spark, docs_df, data_dir))
        for _, stage in corpus_pipeline.STAGES[1:]
    )
    assert same_rows(
        document_keys(deduplicated),
        [key for key in input_keys if key[0] not in (1003, 1009)],
    )
    assert same_rows(
        document_keys(decontaminated), [key for key in input_keys if key[1] != "one"]
    )
    assert (None, None) in document_keys(mixed) and set(document_keys(mixed)) <= set(
        input_keys
    )
    assert same_rows(document_keys(sharded), input_keys)
    assert len({(row["shard"], row["slot"]) for row in sharded}) == len(input_keys)


def test_empty_corpus_produces_no_shards(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [], [])).collect()
        == []
    )


def test_sample_documents_produce_balanced_shards(spark, sample_dir):
    result_pdf = corpus_pipeline.run(spark, sample_dir).toPandas()
    shard_sizes = result_pdf.groupby("shard")["size"].sum()
    assert len(shard_sizes) == 16
    assert (shard_sizes - shard_sizes.mean()).abs().max() <= result_pdf["size"].max()
    assert result_pdf.groupby("text")["doc_id"].nunique().max() == 1
    assert (
        pd.read_parquet(f"{sample_dir}/labels.parquet")
        .merge(result_pdf)["quality"]
        .mean()
        > 0.98
    )


def test_scratch_tables_deletes_files_and_restores_conf(spark):
    original_conf = spark.conf.getAll
    with scratch_tables(spark, "test") as materialize:
        [file_uri, *_] = materialize(spark.range(5)).inputFiles()
        assert Path(file_uri.removeprefix("file:")).exists()
    assert not Path(file_uri.removeprefix("file:")).parents[1].exists()
    assert spark.conf.getAll == original_conf


def test_executor_code_is_pickled_by_value():
    names = {
        argument
        for _, argument, _ in pickletools.genops(cloudpickle.dumps(Passages))
        if type(argument) is str
    }
    assert {"signature_runs", "inverse_powers"} <= names


def test_cli_lists_all_ten_jobs(capsys):
    assert main(["list"], modules=[queries]) == 0
    assert len(capsys.readouterr().out.splitlines()) == 10
