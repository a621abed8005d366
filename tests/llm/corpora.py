"""Small test corpora and helpers. All texts are synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promotide.sources.memory import create_local_df

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"

# Names the operators use for intermediate columns, plus two that need quoting.
CONFLICTING_COLUMNS = (
    "row document text_hash n start end anchor signature node root bucket key tie range earlier "
    "ticket draw origin first counts term a.b odd`name"
).split()


def random_text(num_words: int, seed: int) -> str:
    """Generate a text of random words, nearly all of them distinct."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghiklmnoprstué", k=rng.randint(3, 11)))
        for _ in range(num_words)
    )


def replace_words(text: str, *positions: int) -> str:
    """Replace the words at the given positions with placeholders."""
    return " ".join(
        f"edit{pos}" if pos in positions else word
        for pos, word in enumerate(text.split())
    )


def split_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def make_documents(*texts: str | None, first: int = 0) -> list[dict]:
    return [
        {"doc_id": doc_id, "text": text, "lang": "en", "source": "web"}
        for doc_id, text in enumerate(texts, first)
    ]


def edge_case_rows() -> list[dict]:
    """Return rows covering nulls in every column, empty and very long texts, ties, duplicates and a reused ID."""
    typical_text = random_text(80, seed=900)
    rows = make_documents(
        None,
        None,
        "",
        "",
        " \t\r\n\x0b\x0c",
        "?! ...",
        "one",
        "Ünï ÇODE wörds 日本語 😀\x00  x",
        typical_text,
        typical_text,
        random_text(120_000, seed=901),
        "x" * 70_000,
        "again and " * 9_000,
        first=1000,
    )
    return [
        *rows,
        rows[9],
        rows[9],
        {
            "doc_id": 1006,
            "text": random_text(70, seed=902),
            "lang": None,
            "source": None,
        },
        {"doc_id": None, "text": typical_text, "lang": None, "source": None},
        {"doc_id": None, "text": None, "lang": None, "source": None},
        {
            "doc_id": -(2**63),
            "text": random_text(60, seed=903),
            "lang": "",
            "source": "",
        },
    ]


def create_corpus_df(
    spark: SparkSession, rows: list[dict], *extra_names: str
) -> DataFrame:
    """Create a multi-partition DataFrame with a map column for each of ``CONFLICTING_COLUMNS`` and ``extra_names``."""
    extra_cols = [
        F.create_map(F.lit("mine"), F.lit(name)).alias(name)
        for name in (*CONFLICTING_COLUMNS, *extra_names)
    ]
    return create_local_df(spark, rows, SCHEMA).repartition(3).select("*", *extra_cols)


def collect_and_check_passthrough(result_df: DataFrame) -> list[dict]:
    """Collect rows as dicts, asserting that column names are unique and ``CONFLICTING_COLUMNS`` are unchanged."""
    assert len(set(result_df.columns)) == len(result_df.columns)
    rows = [row.asDict() for row in result_df.collect()]
    assert all(
        row[name] == {"mine": name} for row in rows for name in CONFLICTING_COLUMNS
    )
    return rows


def same_rows(actual: list[tuple], expected: list[tuple]) -> bool:
    return sorted(map(repr, actual)) == sorted(map(repr, expected))


def document_keys(rows: list[dict]) -> list[tuple]:
    return [(row["doc_id"], row["text"]) for row in rows]


def flags_to_spans(flags: list[bool]) -> list[tuple[int, int]]:
    return [match.span() for match in re.finditer(b"\x01+", bytes(flags))]
