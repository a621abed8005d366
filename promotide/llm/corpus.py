"""Read corpus tables and join per-document results back to their source rows.

A *document* is a row with a ``doc_id`` and a ``text``. Operators key it by its id and a hash of its
text, so duplicate rows count as one document and rows with the same id but different text get separate results.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

DOCUMENT_KEY = ["doc_id", "text_hash"]
DOCUMENT_KEY_SCHEMA = "doc_id bigint, text_hash int"

MAX_BROADCAST_BYTES = 32 << 20
_DOCUMENT_KEY_BYTES = 64


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the ``documents``, ``labels``, ``benchmark`` or ``conversations`` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored_size() -> Column:
    """Return the UTF-8 byte length of ``text`` (zero if null), plus one for a separator."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1


def _document_key_columns() -> list[Column]:
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.hash("text").alias("text_hash"),
    ]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text_hash`` and the binary ``text`` of each document."""
    return docs.select(
        *_document_key_columns(), F.col("text").cast("binary").alias("text")
    )


def _left_join_on_document_key(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join on the document key, nesting each document in a ``row`` struct to avoid column name collisions."""
    # Keys that differ in nullability would be cast inside the join, preventing downstream reuse of its partitioning.
    key_type = StructType.fromDDL(DOCUMENT_KEY_SCHEMA)
    nested_docs = docs.select(
        F.struct(*_document_key_columns()).cast(key_type).alias("document"),
        F.struct("*").alias("row"),
    )
    keyed_results = results.withColumn(
        "document", F.struct(*DOCUMENT_KEY).cast(key_type)
    ).drop(*DOCUMENT_KEY)
    return nested_docs.join(keyed_results, "document", "left")


def _anti_join_documents(docs: DataFrame, keys: DataFrame) -> DataFrame:
    return _left_join_on_document_key(
        docs, keys.select(*DOCUMENT_KEY, F.lit(True).alias("is_listed"))
    ).where("is_listed IS NULL")


def attach(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join ``results``, which must have at most one row per document, replacing columns with the same names."""
    result_columns = [name for name in results.columns if name not in DOCUMENT_KEY]
    return _left_join_on_document_key(docs.drop(*result_columns), results).select(
        "row.*", *result_columns
    )


def without(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Anti-join documents against materialized keys. Text is shuffled only if the keys are too large to broadcast."""
    return _anti_join_documents(
        docs,
        broadcast_if_small(excluded_keys, _DOCUMENT_KEY_BYTES * excluded_keys.count()),
    ).select("row.*")


def semi_join_texts(texts: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join keyed texts with materialized keys. Text is shuffled only if the keys are too large to broadcast."""
    return texts.join(
        broadcast_if_small(keys, _DOCUMENT_KEY_BYTES * keys.count()),
        DOCUMENT_KEY,
        "left_semi",
    )


def exclude_and_deduplicate(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Drop the excluded documents and deduplicate the rest by document key, in a single shuffle."""
    # Duplicates may differ in other columns, whose types may not be orderable, so order by their JSON instead.
    window = Window.partitionBy("document").orderBy(
        F.to_json(F.col("row").withField("text", F.lit(0)))
    )
    return (
        _anti_join_documents(docs, excluded_keys)
        .withColumn("n", F.row_number().over(window))
        .where("n = 1")
        .select("row.*")
    )


def broadcast_if_small(df: DataFrame, size_bytes: int) -> DataFrame:
    """Add a broadcast hint if ``size_bytes`` is within the limit; otherwise leave ``df`` for a shuffle join."""
    return F.broadcast(df) if size_bytes <= MAX_BROADCAST_BYTES else df
