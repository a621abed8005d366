"""Jobs that run each corpus operator on the full table with production settings and return auditable results."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from promotide.llm.chat import render_speaker_perspectives
from promotide.llm.corpus import read_table
from promotide.llm.decontamination import measure_contamination
from promotide.llm.language import fit_language_model, identify_language
from promotide.llm.mixing import resample_documents, compute_source_rates
from promotide.llm.near_dedup import classify_near_duplicates
from promotide.llm.passage_dedup import remove_repeated_passages
from promotide.llm.quality import fit_quality_model, score_quality
from promotide.llm.sharding import assign_shards
from promotide.llm.suffix_dedup import remove_repeated_spans
from promotide.llm.token_store import write_token_store
from promotide.sources.workspace import new_scratch_path

SHARDS = 16
TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document using the base rules and boosted trees trained on the labelled documents."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_quality(
        docs, fit_quality_model(docs, read_table(spark, data_dir, "labels"))
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return scored.select(
        "doc_id", *count_columns, "base_failed", "kept", "quality_score"
    )


def stored_token_digests(
    spark: SparkSession,
    data_dir: str,
    *,
    path: str | None = None,
    tokenizer_file: str | None = None
) -> DataFrame:
    """Write all token ids as compressed planes, read them back, and return each document's offset and checksum."""
    token_store = write_token_store(
        read_table(spark, data_dir, "documents"),
        path or new_scratch_path(spark, "tokens"),
        tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER),
        end_id=END_OF_DOCUMENT,
    )
    return token_store.documents().select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, training on two thirds of them and holding out the rest for evaluation."""
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", is_held_out)
    model = fit_language_model(docs.where("NOT held_out"))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def shard_manifest(
    spark: SparkSession, data_dir: str, *, shards: int = SHARDS
) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by byte size and co-locating identical texts."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "text_crc32", F.crc32(F.coalesce("text", F.lit("")))
    )
    return assign_shards(docs, shards).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every conversation once for each participant as the assistant, with its loss masks."""
    return render_speaker_perspectives(read_table(spark, data_dir, "conversations"))


def _removal_summary_columns() -> list[Column]:
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    kept_bytes = F.coalesce("kept_bytes", F.lit(b""))
    return [
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length(kept_bytes)).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2(kept_bytes, 256).alias("kept_sha256"),
    ]


def passage_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages with a near-duplicate in an earlier document, and report the removed spans and sources."""
    deduplicated = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id", *_removal_summary_columns(), "removed_spans", "source_doc_ids"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a class of exact and near-duplicates."""
    classified = classify_near_duplicates(read_table(spark, data_dir, "documents"))
    return classified.select("doc_id", "class_id", "class_size", "is_representative")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by 13-grams from benchmark items."""
    report = measure_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def repeated_byte_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 100-byte substring that also starts earlier in the corpus, and summarize removals per document."""
    return remove_repeated_spans(read_table(spark, data_dir, "documents")).select(
        "doc_id", *_removal_summary_columns()
    )


def source_mixture(
    spark: SparkSession,
    data_dir: str,
    *,
    weights: dict[str, float] | None = None,
    epochs: float = 1.0
) -> DataFrame:
    """Resample and shuffle documents to match the source weights, which default to the square roots of source sizes."""
    docs = read_table(spark, data_dir, "documents")
    return resample_documents(docs, compute_source_rates(docs, weights, epochs=epochs))
