"""Mix sources to target weights using Poisson resampling of documents."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promotide.functions.hashing import seeded_hash, seeded_uniform
from promotide.llm.corpus import broadcast_if_small, stored_size
from promotide.llm.staging import materialize
from promotide.operators.joins import GroupSummary
from promotide.operators.ordering import with_running_total

# Maximum number of copies a single row is exploded into at a time.
_COPIES_PER_BATCH = 1000
_ADDED_COLUMNS = ("rate", "n_copies", "copy", "shuffle_key")
# Estimated per-row overhead in a task, excluding the text.
_ROW_BYTES = 64


def compute_source_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    exponent: float = 0.5,
    epochs: float = 1.0,
    size: Column | None = None,
) -> DataFrame:
    """Compute the ``available`` size, ``target_share`` and required sampling ``rate`` for each ``source``.

    Shares are proportional to ``weights``; unlisted sources get zero weight and sources with no documents
    are ignored. By default, weights are the available sizes raised to ``exponent``: 1 keeps the original
    proportions and 0 weights all sources equally. The expected output size is ``epochs`` times the corpus size,
    measured by ``size`` (default: text bytes plus one). Null is treated as a regular source.
    """
    if not all(
        0 <= number < math.inf for number in (epochs, *(weights or {}).values())
    ):
        raise ValueError("Weights and epochs must be finite and not negative")
    if weights is None:
        weight = F.pow("available", exponent)
    else:
        map_args = [
            F.lit(arg)
            for name, value in weights.items()
            if name is not None
            for arg in (name, float(value))
        ]
        lookup = F.try_element_at(
            F.create_map(*map_args).cast("map<string, double>"), "source"
        )
        weight = F.when(
            F.col("source").isNull(), float(weights.get(None, 0))
        ).otherwise(F.coalesce(lookup, F.lit(0)))
    sizes = docs.groupBy("source").agg(
        F.sum(stored_size() if size is None else size).alias("available")
    )
    sources = materialize(
        sizes.withColumn(
            "weight", F.when(F.col("available") > 0, weight).otherwise(0.0)
        ),
        "sources",
    )
    total_size, total_weight = sources.agg(F.sum("available"), F.sum("weight")).first()
    share = F.col("weight") / (total_weight or 1.0)
    rate = F.coalesce(
        F.try_divide(share * epochs * (total_size or 0), "available"), F.lit(0.0)
    )
    return sources.select(
        "source", "available", share.alias("target_share"), rate.alias("rate")
    )


def _build_poisson_cdf_tables(rates: DataFrame) -> DataFrame:
    """Build a Poisson CDF lookup table for each source, starting at the count ``least``.

    Tail probabilities beyond nine standard deviations are negligible at double precision. Using the ratio of
    consecutive probabilities, rate / count, avoids underflow in exp(-rate) at high rates.
    """
    source_window = Window.partitionBy("origin")
    cumulative_window = source_window.orderBy("n")
    return (
        rates.where("rate > 0")
        .selectExpr(
            "struct(source) AS origin",
            "rate",
            "greatest(floor(rate - 9 * sqrt(rate)), 0) AS least",
        )
        .selectExpr(
            "*", "explode(sequence(least, ceil(rate + 9 * sqrt(rate)) + 12)) AS n"
        )
        .withColumn(
            "mass",
            F.exp(
                F.sum(F.expr("IF(n = least, 0, ln(rate / n))")).over(cumulative_window)
            ),
        )
        .withColumn(
            "at_most",
            F.sum("mass").over(cumulative_window) / F.sum("mass").over(source_window),
        )
        .groupBy("origin", "rate", "least")
        .agg(F.sort_array(F.collect_list("at_most")).alias("cumulative"))
    )


def sampling_key() -> Column:
    """Return the key for deterministic sampling: ``doc_id``, or a hash of the text if the id is null."""
    return F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text"))


def shuffle_key(doc_key: Column, copy_index: Column, seed: int = 0) -> Column:
    """Return the sort key for the global shuffle, given a document's ``sampling_key`` and copy index."""
    return seeded_hash(seed, doc_key, copy_index.cast("long"))


def resample_documents(
    docs: DataFrame, rates: DataFrame, *, seed: int = 0, annotate: bool = True
) -> DataFrame:
    """Poisson-resample each document at the ``rate`` of its ``source`` and shuffle all copies globally.

    Copy counts use inverse transform sampling on a hash of the seed and id, so they are stable across reruns and
    retries, and raising a rate never removes copies. With ``annotate``, the output includes ``rate``, ``n_copies``,
    ``copy`` (zero-based) and the sort key ``shuffle_key``, overwriting existing columns with those names.

    Texts pass through unchanged, including null, empty and long ones; the text seeds sampling only if the id is
    null. Duplicate rows get the same count and are each replicated. Sources without a positive rate are dropped,
    and empty input produces empty output.
    """
    cdf_tables = materialize(_build_poisson_cdf_tables(rates), "poisson-tables")
    row_bytes = F.expr(
        "64 + 8 * size(cumulative) + coalesce(octet_length(origin.source), 0)"
    )
    table_bytes, max_rate = cdf_tables.agg(F.sum(row_bytes), F.max("rate")).first()
    keyed_docs = (docs.drop(*_ADDED_COLUMNS) if annotate else docs).select(
        F.struct("source").alias("origin"),
        sampling_key().alias("ticket"),
        seeded_uniform(seed, sampling_key()).alias("draw"),
        F.struct("*").alias("row"),
    )
    batches = (
        keyed_docs.join(broadcast_if_small(cdf_tables, table_bytes or 0), "origin")
        .selectExpr(
            "row",
            "ticket",
            "rate",
            "least + size(filter(cumulative, at_most -> at_most < draw)) AS n_copies",
        )
        .selectExpr(
            "*",
            f"explode(IF(n_copies > 0, sequence(0L, n_copies - 1, {_COPIES_PER_BATCH}L), NULL)) AS first",
        )
    )
    if (max_rate or 0) > _COPIES_PER_BATCH:
        # Repartition to avoid skew: a tiny source with a large share would be exploded by the few tasks that read it.
        is_hot = F.col("rate") > _COPIES_PER_BATCH
        num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        batches = batches.where(~is_hot).unionByName(
            batches.where(is_hot).repartition(num_partitions, "ticket", "first")
        )
    return (
        batches.selectExpr(
            "*",
            f"explode(sequence(first, least(first + {_COPIES_PER_BATCH}, n_copies) - 1)) AS copy",
        )
        .withColumn("shuffle_key", shuffle_key(F.col("ticket"), F.col("copy"), seed))
        .orderBy("shuffle_key")
        .select("row.*", *(_ADDED_COLUMNS if annotate else ()))
    )


def restore_shuffle_keys(
    mix: DataFrame, *, seed: int = 0, task_bytes: int = 64 << 20
) -> DataFrame:
    """Recompute shuffle keys for a mix stored without annotations by numbering each document's copies.

    Returns ``doc_id``, ``size``, ``shuffle_key`` and the full input ``row`` as a struct. Copies whose total size
    exceeds ``task_bytes`` are numbered across multiple tasks, which does not affect the keys. Rows with a null id
    are keyed by text, rows that share an id are numbered in size order, and empty input produces empty output.
    """
    copies = mix.select(
        "doc_id",
        sampling_key().alias("ticket"),
        stored_size().alias("size"),
        F.struct("*").alias("row"),
    )
    bytes_per_key = copies.groupBy("ticket").agg(
        F.sum(F.col("size") + _ROW_BYTES).alias("bytes")
    )
    hot_keys = GroupSummary(
        bytes_per_key.where(F.col("bytes") > task_bytes).drop("bytes"), ["ticket"]
    )
    copy_index = F.row_number().over(Window.partitionBy("ticket").orderBy("size")) - 1
    numbered = hot_keys.attach(copies, "left_anti").withColumn("before", copy_index)
    if not hot_keys.rows.isEmpty():
        # Identical rows need a tiebreaker to be split across tasks; materializing keeps these arbitrary ids stable.
        hot_copies = materialize(
            hot_keys.attach(copies).withColumn(
                "arrival", F.monotonically_increasing_id()
            ),
            "hot-copies",
        )
        hot_numbered = with_running_total(
            hot_copies, ["ticket"], ["size", "arrival"], F.lit(1)
        )
        numbered = numbered.unionByName(hot_numbered.select(*numbered.columns))
    key = shuffle_key(F.col("ticket"), F.col("before"), seed)
    return numbered.select("doc_id", "size", key.alias("shuffle_key"), "row")
