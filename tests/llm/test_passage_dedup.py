"""Tests for compact windows and near-duplicate passage removal."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from promotide.llm import queries
from promotide.llm.compact_windows import PassageRule, Passages, build_compact_windows
from promotide.llm.corpus import read_table
from promotide.llm.passage_dedup import find_repeated_passages, remove_repeated_passages
from promotide.llm.text import Texts
from tests.llm.corpora import (
    collect_and_check_passthrough,
    replace_words,
    create_corpus_df,
    document_keys,
    make_documents,
    edge_case_rows,
    split_words,
    random_text,
    same_rows,
)
from tests.support.compare import index_by_key


def exact_repeats(rows):
    """Yield the document ID and byte range of each 50-word passage also found in a document with a lower ID."""
    first_seen = {}
    for doc_id, text in sorted(document_keys(rows)):
        word_spans = [
            match.span()
            for match in re.finditer(rb"[0-9A-Za-z\x80-\xff]+", text.encode())
        ]
        words = split_words(text)
        for start in range(len(words) - 49):
            if (
                first_seen.setdefault(hash(tuple(words[start : start + 50])), doc_id)
                < doc_id
            ):
                yield doc_id, word_spans[start][0], word_spans[start + 49][1]


def shingle_sets(text):
    """Return the shingle set of each 50-word passage."""
    words = split_words(text)
    shingles = [
        hash(tuple(words[start : start + 5])) for start in range(len(words) - 4)
    ]
    return [set(shingles[start : start + 46]) for start in range(len(words) - 49)]


def signature_sets(text):
    """Return the signature set of each 50-word passage."""
    runs = Passages(Texts.of(pa.array([text])), PassageRule()).signature_runs()
    return [
        set(bands)
        for bands in zip(
            *(np.repeat(band, last - first + 1) for band, first, last in runs)
        )
    ]


def are_similar(left, right):
    return len(left & right) / len(left | right) >= 0.8


def assert_covers(result, duplicates):
    assert duplicates
    for doc_id, start, end in duplicates:
        assert any(
            span.start <= start and end <= span.end
            for span in result[doc_id].removed_spans
        )


def test_compact_windows_cover_each_passage_once_with_its_minhash():
    rng = np.random.default_rng(0)
    for cardinality in (1, 3, 2**31):
        hashes = rng.integers(0, cardinality, 700).astype(np.uint64) << 32
        windows = build_compact_windows(
            hashes, np.array([0, 300, 310]), np.array([296, 306, 700]), width=20
        )
        covered = [
            (start, hashes[centre])
            for left, centre, right in windows.T
            for start in range(max(left, centre - 19), min(centre, right - 20) + 1)
        ]
        assert covered == [
            (start, hashes[start : start + 20].min())
            for start in [*range(277), *range(310, 681)]
        ]
        assert windows.shape[1] < 700 / 7


def test_signature_collision_rate_reflects_passage_similarity():
    texts = [
        text
        for seed in range(400)
        for text in (random_text(50, seed), replace_words(random_text(50, seed), 25))
    ]
    bands = [
        signatures
        for signatures, _, _ in Passages(
            Texts.of(pa.array(texts)), PassageRule()
        ).signature_runs()
    ]
    collisions = np.array([signatures[::2] == signatures[1::2] for signatures in bands])
    assert abs(collisions.mean() - (41 / 51) ** 2) < 0.04
    assert collisions.any(axis=0).mean() > 0.92


def test_removes_only_exact_and_near_duplicate_passages(spark):
    passage = random_text(200, 1)
    short_passage = random_text(49, 2)
    rows = make_documents(
        f"{random_text(30, 3)} {passage} {random_text(9, 4)} {short_passage}",
        f"Before: {passage}. After",
        f"{random_text(20, 5)} {replace_words(passage, 60, 140)} {random_text(20, 6)}",
        passage.replace("a", "A").replace(" ", ",\n"),
        f"{random_text(40, 7)} {short_passage} {random_text(40, 8)}",
        replace_words(passage, *range(0, 200, 12)),
        f"{random_text(60, 9)} {random_text(60, 9)}",
    )
    result = index_by_key(
        remove_repeated_passages(create_corpus_df(spark, rows)), "doc_id"
    )
    remaining_texts = [result[doc_id].kept_text for doc_id in (1, 2, 3)]
    assert remaining_texts == [
        "Before: . After",
        f"{random_text(20, 5)}  {random_text(20, 6)}",
        "",
    ]
    assert result[2].source_doc_ids == [0]
    assert all(
        result[doc_id].kept_text == rows[doc_id]["text"] for doc_id in (0, 4, 5, 6)
    )

    near_duplicate = index_by_key(
        find_repeated_passages(create_corpus_df(spark, rows)), "doc_id"
    )[2]
    assert near_duplicate.similarity == 41 / 51
    assert (
        rows[0]["text"].encode()[
            near_duplicate.source_start : near_duplicate.source_end
        ]
        == passage.encode()
    )


def test_partial_overlap_does_not_mask_exact_duplicates(spark):
    rng = random.Random(0)
    passages = [random_text(50, seed) for seed in range(60)]
    partial_overlaps = [
        f"{passage.rsplit(' ', 2)[0]} {random_text(9, 100 + seed)}"
        for seed, passage in enumerate(passages)
    ]
    fragments = [random_text(rng.randint(5, 45), 200 + seed) for seed in range(6)]
    mixed_texts = [" ".join(rng.choices(fragments, k=5)) for _ in range(80)]
    rows = make_documents(*partial_overlaps, *passages, *passages, *mixed_texts)
    result = index_by_key(
        remove_repeated_passages(create_corpus_df(spark, rows)), "doc_id"
    )
    assert_covers(result, list(exact_repeats(rows)))
    assert not any(result[doc_id].removed_spans for doc_id in range(120))


def test_partial_overlap_does_not_mask_near_duplicates(spark):
    passages = [random_text(51, seed).split() for seed in range(90)]
    # Cycle through single-word substitution, insertion and deletion.
    edits = [(["edit"], 26), (["edit"], 25), ([], 26)] * 30
    duplicates = [
        " ".join([*words[:25], *inserted, *words[suffix_start:]])
        for words, (inserted, suffix_start) in zip(passages, edits)
    ]
    baseline_rows = make_documents(*map(" ".join, passages), *duplicates, first=100)
    overlapping_rows = make_documents(
        *(
            f"{' '.join(words[:44])} {random_text(9, 100 + seed)}"
            for seed, words in enumerate(passages)
        )
    )

    def find_duplicate_pairs(rows):
        return {
            (row.doc_id, row.source_doc_id)
            for row in find_repeated_passages(create_corpus_df(spark, rows)).collect()
        }

    expected = find_duplicate_pairs(baseline_rows)
    assert len(expected) > 80
    assert (
        expected
        <= find_duplicate_pairs([*overlapping_rows, *baseline_rows])
        <= {(190 + seed, 100 + seed) for seed in range(90)}
    )


def test_removes_near_duplicates_anywhere_in_long_text_despite_partial_overlap(spark):
    passages = [random_text(50, seed) for seed in range(40)]
    partial_overlaps = [
        f"{passage.rsplit(' ', 6)[0]} {random_text(9, 100 + seed)}"
        for seed, passage in enumerate(passages)
    ]
    sources = [
        f"{random_text(300, 200 + seed)} {passage}"
        for seed, passage in enumerate(passages)
    ]
    fillers = [
        (random_text(200, 300 + seed), random_text(200, 400 + seed))
        for seed in range(40)
    ]
    duplicates = [
        f"{a} {replace_words(passage, 25)} {b} {replace_words(passage, 25)}"
        for passage, (a, b) in zip(passages, fillers)
    ]
    result = index_by_key(
        remove_repeated_passages(
            create_corpus_df(
                spark, make_documents(*partial_overlaps, *sources, *duplicates)
            )
        ),
        "doc_id",
    )
    assert not any(result[doc_id].removed_spans for doc_id in range(80))
    assert (
        sum(
            result[80 + seed].kept_text == f"{a}  {b} "
            for seed, (a, b) in enumerate(fillers)
        )
        >= 38
    )


def test_detects_short_near_duplicates_with_edit_at_any_position(spark):
    cases = [(length, [pos]) for length in range(51, 61) for pos in range(length)] + [
        (58, [4, 53])
    ]
    sources = [random_text(length, seed) for seed, (length, _) in enumerate(cases)]
    duplicates = [
        f"left side {replace_words(source, *positions)} right side"
        for source, (_, positions) in zip(sources, cases)
    ]
    result = index_by_key(
        remove_repeated_passages(
            create_corpus_df(spark, make_documents(*sources, *duplicates))
        ),
        "doc_id",
    )
    passages = Passages(Texts.of(pa.array(sources + duplicates)), PassageRule())
    signatures = [set() for _ in result]
    for band, first, _ in passages.signature_runs():
        for doc_id, signature in zip(passages.owners[first], band):
            signatures[doc_id].add(signature)
    num_fully_removed = 0
    for source_id, (length, positions) in enumerate(cases):
        row = result[len(cases) + source_id]
        assert row.source_doc_ids == (
            [source_id] if signatures[source_id] & signatures[row.doc_id] else []
        )
        assert row.kept_text.startswith("left side ") and row.kept_text.endswith(
            " right side"
        )
        boundary_edits = [f"edit{pos}" for pos in positions if pos in (0, length - 1)]
        num_fully_removed += row.kept_text.split()[2:-2] == boundary_edits
    assert num_fully_removed > 0.92 * len(cases)


def test_passage_with_swapped_halves_matches_full_source_span():
    first_half = random_text(25, 1)
    second_half = random_text(25, 2)
    texts = (f"{first_half} {second_half}", f"{second_half} {first_half}")
    candidate, source = (
        Passages(Texts.of(pa.array([text])), PassageRule()) for text in texts
    )
    matches = candidate.compare(source)[1]
    assert matches["words"].tolist() == matches["source_words"].tolist() == [[0, 49]]


def test_aligns_passages_with_source_at_any_offset():
    passage = random_text(52, 1)
    words = passage.split()
    pairs = [
        (replace_words(passage, 3), passage),
        (" ".join([*words[:3], "edit", *words[3:]]), passage),
        (" ".join([*words[:3], *words[4:]]), passage),
        (
            replace_words(passage, 25),
            f"{' '.join(words[:12])} {random_text(60, 2)} {passage}",
        ),
    ]
    candidates, sources = (
        Passages(Texts.of(pa.array(texts)), PassageRule()) for texts in zip(*pairs)
    )
    expected = [
        any(
            are_similar(shingles, source_shingles)
            for source_shingles in shingle_sets(source)
        )
        for text, source in pairs
        for shingles in shingle_sets(text)
    ]
    assert candidates.compare(sources)[2].tolist() == expected


@pytest.mark.parametrize("settings", [{}, {"tile_bytes": 2000}])
def test_template_variant_detection_matches_brute_force(spark, settings):
    rng = random.Random(0)
    texts = []
    similar_pairs = set()
    required_doc_ids = set()
    for seed in range(12):
        words = random_text(60, seed).split()
        seen_passages = []
        for variant in range(40):
            slot_words = [
                f"slot{pos}x{100 + variant if variant < 10 else rng.randrange(5)}"
                for pos in range(3)
            ]
            doc_id, text = len(texts), " ".join([*words[:28], *slot_words, *words[31:]])
            passages = list(zip(shingle_sets(text), signature_sets(text)))
            for shingles, signatures in passages:
                for source_id, source_shingles, source_signatures in seen_passages:
                    if are_similar(shingles, source_shingles):
                        similar_pairs.add((doc_id, source_id))
                        if signatures & source_signatures:
                            required_doc_ids.add(doc_id)
            seen_passages += [(doc_id, *passage) for passage in passages]
            texts.append(text)
    matches = find_repeated_passages(
        create_corpus_df(spark, make_documents(*texts)), PassageRule(**settings)
    ).collect()
    assert len(required_doc_ids) > 200
    assert len(required_doc_ids - {row.doc_id for row in matches}) == 0
    assert {(row.doc_id, row.source_doc_id) for row in matches} <= similar_pairs


def test_handles_edge_case_rows(spark):
    long_text_suffix = " ".join(random_text(120_000, 901).split()[-70:])
    rows = [
        *edge_case_rows(),
        *make_documents(long_text_suffix, "again and " * 40, first=2000),
    ]
    result = collect_and_check_passthrough(
        remove_repeated_passages(
            create_corpus_df(spark, rows, "source_doc_ids", "source_text", "similarity")
        )
    )
    assert same_rows(document_keys(result), document_keys(rows))
    expected_changes = {1009: ("", [1008]), 2000: ("", [1010]), 2001: (" ", [1012])}
    for row in result:
        assert (row["kept_text"], row["source_doc_ids"]) == expected_changes.get(
            row["doc_id"], (row["text"], [])
        )
    assert remove_repeated_passages(create_corpus_df(spark, [])).collect() == []


def test_job_finds_all_exact_duplicate_passages_in_sample_documents(spark, sample_dir):
    result = index_by_key(queries.passage_removals(spark, sample_dir), "doc_id")
    duplicates = list(
        exact_repeats(read_table(spark, sample_dir, "documents").collect())
    )
    assert_covers(result, duplicates)
    assert sum(row.n_removed > 0 for row in result.values()) < 1.25 * len(
        {doc_id for doc_id, _, _ in duplicates}
    )
