"""Detect documents that contain benchmark text, using phrase search over a positional index."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promotide.llm.corpus import DOCUMENT_KEY, without
from promotide.llm.positional_index import PositionalIndex, build_index, tokenize_words
from promotide.llm.spans import find_covered_spans
from promotide.llm.staging import materialize
from promotide.sources.workspace import scratch_folder


@dataclass(frozen=True)
class ContaminationRule:
    """A document is contaminated if matches of benchmark windows cover at least ``percent`` percent of its words.

    A window is ``window_words`` consecutive words of a benchmark item, or the whole item if it is shorter. Each
    word may be up to ``slop`` positions away from its expected position.
    """

    window_words: int = 13
    percent: int = 5
    slop: int = 0

    def __post_init__(self) -> None:
        if self.window_words < 1 or self.slop < 0:
            raise ValueError(
                "A window needs at least one word, and the slop must not be negative"
            )


def _explode_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    return (
        benchmark.select(
            F.col("item_id").alias("query_id"),
            tokenize_words(F.col("text")).alias("words"),
        )
        .selectExpr(
            "*",
            f"explode(sequence(1, greatest(size(words) - {window_words} + 1, 1))) AS first",
        )
        .select(
            "query_id", F.slice("words", F.col("first"), window_words).alias("words")
        )
    )


def build_contamination_report(
    index: PositionalIndex,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Check every indexed row against a benchmark (``item_id``, ``text``) without rescanning the corpus.

    Returns ``doc_id``, ``text_hash``, ``n_words``, ``hit_spans`` (word offsets), ``n_hit`` (total matched words),
    ``item_ids`` (matching items, as sorted strings) and ``contaminated``.

    Null and empty texts on either side have no words and no matches; long texts are searched in full. Items with
    a null id can match but are omitted from ``item_ids``, and duplicate items count once. Duplicate rows and rows
    with a null id are reported normally. Other columns are ignored, an empty benchmark matches nothing, and an empty
    corpus returns no rows.
    """
    matches = materialize(
        index.search(
            _explode_benchmark_windows(benchmark, rule.window_words), slop=rule.slop
        ),
        "benchmark-matches",
    )
    matches = matches.withColumn("document", F.struct(*DOCUMENT_KEY))
    spans = (
        find_covered_spans(matches, ["document"])
        .groupBy("document")
        .agg(
            F.expr("sort_array(collect_list((start, end))) AS spans"),
            F.expr("sum(end - start) AS hit"),
        )
    )
    matched_items = matches.groupBy("document").agg(
        F.sort_array(F.collect_set("query_id")).alias("items")
    )
    return (
        index.documents()
        .withColumn("document", F.struct(*DOCUMENT_KEY))
        .join(spans.join(matched_items, "document"), "document", "left")
        .selectExpr(
            *DOCUMENT_KEY,
            "n_words",
            "coalesce(spans, array()) AS hit_spans",
            "coalesce(hit, 0) AS n_hit",
            "coalesce(items, array()) AS item_ids",
            f"coalesce(100 * hit >= {rule.percent} * n_words, false) AS contaminated",
        )
    )


def measure_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Run ``build_contamination_report`` on a temporary index of ``docs`` and materialize the result."""
    with scratch_folder(docs.sparkSession, "positional-index") as index_dir:
        return materialize(
            build_contamination_report(
                build_index(docs, f"{index_dir}/rows"), benchmark, rule
            ),
            "contamination",
        )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop contaminated documents and return the remaining rows unchanged."""
    return without(
        docs, measure_contamination(docs, benchmark, rule).where("contaminated")
    )
