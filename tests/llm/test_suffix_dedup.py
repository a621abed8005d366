"""Tests for difference-cover suffix sorting and exact substring deduplication."""

import hashlib
import random

import numpy as np
import pytest

from promotide.llm import queries
from promotide.llm.corpus import read_table
from promotide.llm.suffix_array import COVER, PERIOD, SuffixSorter, mark_repeated_starts
from promotide.llm.suffix_dedup import remove_repeated_spans
from tests.llm.corpora import (
    collect_and_check_passthrough,
    create_corpus_df,
    document_keys,
    make_documents,
    edge_case_rows,
    random_text,
    same_rows,
    flags_to_spans,
)


def removed_bytes(rows, length):
    """Return a mask of duplicate bytes per distinct document, using a brute-force sliding window scan."""
    seen, masks = set(), {}
    for doc_id, text in sorted({key for key in document_keys(rows) if None not in key}):
        data = text.encode()
        mask = masks[doc_id, text] = np.zeros(len(data), bool)
        for start in range(len(data) - length + 1):
            window = data[start : start + length]
            if window in seen:
                mask[start : start + length] = True
            seen.add(window)
    return masks


def assert_matches_brute_force(result, rows, length):
    masks = removed_bytes(rows, length)
    assert same_rows(document_keys(result), document_keys(rows))
    for row in result:
        data = np.frombuffer((row["text"] or "").encode(), np.uint8)
        mask = masks.get((row["doc_id"], row["text"]), np.zeros(len(data), bool))
        assert [tuple(span) for span in row["removed_spans"]] == flags_to_spans(mask)
        assert row["kept_bytes"] == (
            None if row["text"] is None else data[~mask].tobytes()
        )


def repetitive_texts():
    rng = random.Random(0)
    yield from (
        b"a",
        b"a" * 300,
        b"\0" * 200,
        b"ab" * 170 + b"a",
        bytes(range(256)) * 3,
    )
    for _ in range(25):
        parts = [bytes(rng.choices(b"\0a\xff", k=rng.randint(1, 90))) for _ in range(3)]
        yield b"".join(rng.choices(parts, k=rng.randint(1, 25)))


def test_difference_cover_generates_all_residues():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


def test_concatenated_buckets_form_suffix_array():
    for text in repetitive_texts():
        buckets = list(SuffixSorter(text).buckets(np.arange(len(text)), bucket_size=50))
        assert np.concatenate(buckets).tolist() == sorted(
            range(len(text)), key=lambda start: text[start:]
        )
    text = random_text(3000, 0).encode()
    assert (
        max(
            map(len, SuffixSorter(text).buckets(np.arange(len(text)), bucket_size=1000))
        )
        < 2000
    )


@pytest.mark.parametrize("length", [1, 5, 32, 100])
def test_depth_limited_sort_finds_all_repeats(length):
    for text in repetitive_texts():
        starts = np.arange(max(len(text) - length + 1, 0))
        expected = [
            start for start in starts if text.find(text[start : start + length]) < start
        ]
        assert (
            np.flatnonzero(
                mark_repeated_starts(text, starts, length, bucket_size=64)
            ).tolist()
            == expected
        )


@pytest.mark.parametrize(
    "length, block_bytes", [(100, 2 << 20), (100, 1500), (7, 400), (1, 3000)]
)
def test_dedup_matches_brute_force_across_block_sizes(spark, length, block_bytes):
    rng = random.Random(length)
    parts = [random_text(rng.randint(2, 40), seed) for seed in range(12)] + [
        "ab" * 70,
        "é" * 55,
    ]
    line = "0123456789" + random_text(30, 77).replace("é", "e")
    boundary_texts = [
        line[:99],
        f"<{line[:99]}>",
        f"[{line[:100]}]",
        f"({line[:100]})",
        line[100:160],
        line[160:],
        line[100:],
    ]
    mixed_texts = ["".join(rng.choices(parts, k=rng.randint(1, 6))) for _ in range(60)]
    rows = make_documents(*boundary_texts, "z" * 100, "y" * 101, *mixed_texts)
    deduped_df = remove_repeated_spans(
        create_corpus_df(spark, rows), min_bytes=length, block_bytes=block_bytes
    )
    assert_matches_brute_force(collect_and_check_passthrough(deduped_df), rows, length)


@pytest.mark.parametrize("block_bytes", [2 << 20, 300])
def test_dedup_handles_edge_case_rows(spark, block_bytes):
    # The second text repeats the first up to the first byte of its last character.
    rows = [
        *edge_case_rows(),
        *make_documents(
            random_text(30, 5) + "é",
            random_text(30, 5) + "ü",
            random_text(120_000, 901)[500_000:600_000],
        ),
    ]
    deduped_rows = collect_and_check_passthrough(
        remove_repeated_spans(
            create_corpus_df(spark, rows, "kept_text", "piece"), block_bytes=block_bytes
        )
    )
    assert_matches_brute_force(deduped_rows, rows, 100)
    assert [row["kept_text"] for row in deduped_rows if row["doc_id"] == 1] == ["�"]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(create_corpus_df(spark, [])).collect() == []


def test_job_matches_brute_force_on_sample_documents(spark, sample_dir):
    expected = []
    for (doc_id, text), mask in removed_bytes(
        read_table(spark, sample_dir, "documents").collect(), 100
    ).items():
        digest = hashlib.sha256(
            np.frombuffer(text.encode(), np.uint8)[~mask]
        ).hexdigest()
        expected.append(
            (doc_id, len(mask), mask.sum(), len(flags_to_spans(mask)), digest)
        )
    assert (
        sorted(map(tuple, queries.repeated_byte_removals(spark, sample_dir).collect()))
        == expected
    )
