"""Merge half-open ranges ``[start, end)`` within documents and remove them from the text."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promotide.llm.arrays import lengths_to_offsets
from promotide.llm.corpus import DOCUMENT_KEY, attach
from promotide.llm.text import Texts, Tokens, iter_chunk_slices


def find_covered_spans(
    ranges: DataFrame, keys: Sequence[str] = DOCUMENT_KEY, weight: str = "1"
) -> DataFrame:
    """Find, per key, the maximal spans where the total weight of the covering ranges is positive.

    By default this merges overlapping and adjacent ranges. A weight of -1 subtracts a range.
    """
    endpoints_expr = f"inline(array(struct(start AS at, {weight} AS step), struct(end AS at, -({weight}) AS step)))"
    position_window = Window.partitionBy(*keys).orderBy("at")
    return (
        ranges.repartition(*keys)
        .selectExpr(*keys, endpoints_expr)
        .groupBy(*keys, "at")
        .agg(F.sum("step").alias("step"))
        .where("step != 0")
        .withColumn("depth", F.sum("step").over(position_window))
        .where("(depth > 0) != (depth - step > 0)")
        .withColumn("end", F.lead("at").over(position_window))
        .where("depth > 0")
        .select(*keys, F.col("at").alias("start"), "end")
    )


def collect_removed_spans(spans: DataFrame) -> DataFrame:
    """Aggregate each document's disjoint spans into a sorted ``removed_spans`` array."""
    return spans.groupBy(*DOCUMENT_KEY).agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("removed_spans")
    )


def _bytes_outside_spans(texts: Texts, spans: pa.ListArray) -> pa.Array:
    counts = spans.value_lengths().fill_null(0).to_numpy()
    flat_spans = spans.flatten()
    span_offsets = lengths_to_offsets(counts)
    text_starts = np.repeat(texts.bounds[:-1], counts)
    starts = np.insert(
        text_starts + flat_spans.field("end").to_numpy(),
        span_offsets[:-1],
        texts.bounds[:-1],
    )
    ends = np.insert(
        text_starts + flat_spans.field("start").to_numpy(),
        span_offsets[1:],
        texts.bounds[1:],
    )
    return Tokens(texts.raw, starts, ends, lengths_to_offsets(counts + 1)).joined()


def _text_without_spans(text: Column, spans: Column) -> Column:
    @F.arrow_udf("binary")
    def strip_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _bytes_outside_spans(Texts.of(texts[rows]), spans[rows])
                for rows in iter_chunk_slices(texts)
            ]
        )

    # Pass null for texts without spans to avoid serializing them to the Python worker.
    return F.when(spans.isNull(), text).otherwise(
        strip_spans(F.when(spans.isNotNull(), text), spans)
    )


def remove_spans(docs: DataFrame, removals: DataFrame) -> DataFrame:
    """Join ``removals`` (one row per affected document) and add the text left after removing its ``removed_spans``.

    ``kept_bytes`` holds the remaining bytes. ``kept_text`` decodes them, replacing partially removed
    characters with U+FFFD. Both are null for a null text.
    """
    spans = F.col("removed_spans")
    return (
        attach(docs, removals)
        .withColumn(
            "kept_bytes", _text_without_spans(F.col("text").cast("binary"), spans)
        )
        .withColumn("kept_text", F.make_valid_utf8(F.col("kept_bytes").cast("string")))
        .withColumn("removed_spans", F.coalesce(spans, F.array()))
    )
