"""From raw documents to training shards: filter, deduplicate, decontaminate, mix and shard.

Each stage takes the Spark session, the previous stage's output and the input table directory. All stages except
the last preserve the input columns, regardless of their names. Every stage processes long texts without
truncation, passes through nulls in unused columns, and returns an empty DataFrame for empty input.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promotide.llm.corpus import read_table
from promotide.llm.decontamination import drop_contaminated
from promotide.llm.mixing import (
    resample_documents,
    restore_shuffle_keys,
    compute_source_rates,
)
from promotide.llm.near_dedup import drop_near_duplicates
from promotide.llm.quality import drop_low_quality, fit_quality_model
from promotide.llm.queries import SHARDS
from promotide.llm.sharding import assign_shards, write_shards
from promotide.llm.staging import scratch_tables, materialize
from promotide.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the base quality rules or by the tree model trained on ``labels``.

    Null and empty texts are dropped. Duplicate rows and rows with a null ID are each evaluated on their text.
    """
    return drop_low_quality(
        docs, fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates.

    Duplicate rows collapse to one row, as do empty texts. Rows with a null text or ID never match and are kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with ``benchmark`` items.

    Null and empty texts are kept. Duplicate rows and rows with a null ID are each evaluated on their text.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source in proportion to the square root of its size. Upsampled rows keep their ``doc_id``.

    Null is treated as its own source, null or empty text has size 1, and duplicate rows get the same copy count.
    """
    return resample_documents(docs, compute_source_rates(docs), annotate=False)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split the shuffled mix into shards of equal byte size, adding ``size``, ``shard`` and ``slot``.

    Every row gets its own slot, including duplicates and rows with a null ID. Null or empty text has size 1.
    Input columns with the same names as the added columns are overwritten.
    """
    sharded_df = assign_shards(
        restore_shuffle_keys(docs), SHARDS, key=F.col("shuffle_key"), size=F.col("size")
    )
    new_cols = ["size", "shard", "slot"]
    return sharded_df.select(
        *(F.col("row")[name].alias(name) for name in docs.drop(*new_cols).columns),
        *new_cols
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (final_name, final_stage) = STAGES
    with scratch_tables(spark, "corpus-stages") as store:
        for _, stage in upstream_stages:
            docs = store(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir), final_name)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the shards")
    arguments = parser.parse_args()
    write_shards(run(build_session(), arguments.data_dir), arguments.output_dir)
