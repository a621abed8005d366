"""Tests for the positional index and benchmark decontamination."""

import random
from collections import Counter

import duckdb
import pytest

from promotide.llm import corpus, queries
from promotide.llm.decontamination import (
    ContaminationRule,
    drop_contaminated,
    measure_contamination,
)
from promotide.llm.positional_index import build_index
from promotide.llm.queries_sql import BENCHMARK_CONTAMINATION
from promotide.sources.memory import create_local_df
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


def create_items_df(spark, *items):
    rows = [{"item_id": item_id, "text": text} for item_id, text in items]
    return create_local_df(
        spark, rows, "item_id bigint, text string, words int, first int"
    )


def find_phrase_brute_force(phrase, words, frequencies, slop):
    anchor = min(range(len(phrase)), key=lambda pos: frequencies[phrase[pos]])
    for start in (
        pos - anchor for pos, word in enumerate(words) if word == phrase[anchor]
    ):
        nearest = [
            min(
                (
                    (abs(pos - expected_pos), pos)
                    for pos, word in enumerate(words)
                    if word == term
                ),
                default=(99, 0),
            )
            for expected_pos, term in enumerate(phrase, start)
        ]
        distances, positions = zip(*nearest)
        if max(distances) <= slop:
            yield min(positions), max(positions) + 1, max(distances)


@pytest.mark.parametrize("slop, max_broadcast_bytes", [(0, 1 << 20), (2, 0)])
def test_search_matches_brute_force_across_segments_and_blocks(
    spark, tmp_path, monkeypatch, slop, max_broadcast_bytes
):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_BYTES", max_broadcast_bytes)
    rng = random.Random(slop)
    terms = ["the", "a", "of", "rare", "é"]
    weights = [9, 5, 3, 1, 1]
    texts = [rng.choices(terms, weights, k=rng.randint(0, 25)) for _ in range(60)]
    phrases = [rng.choices(terms, weights, k=rng.randint(1, 6)) for _ in range(40)] + [
        ["the", "absent"]
    ]
    index = build_index(
        create_corpus_df(spark, make_documents(*map(" ".join, texts))),
        f"{tmp_path}/index",
        segment_bytes=700,
    )
    query_rows = [
        {"query_id": query_id, "words": words}
        for query_id, words in enumerate([*phrases, [], None])
    ]
    duplicated_queries_df = create_local_df(
        spark, query_rows * 2, "query_id int, words array<string>"
    )
    matches_df = index.search(duplicated_queries_df, slop=slop, block_bytes=4000)
    frequencies = Counter(word for words in texts for word in words)
    expected = [
        (doc_id, str(query_id), *match)
        for doc_id, words in enumerate(texts)
        for query_id, phrase in enumerate(phrases)
        for match in find_phrase_brute_force(phrase, words, frequencies, slop)
    ]
    assert sorted(map(tuple, matches_df.drop("text_hash").collect())) == sorted(
        expected
    )


def test_counts_hits_and_applies_threshold_with_edge_case_rows(spark):
    item = random_text(20, 1)
    long_text_suffix = " ".join(random_text(120_000, 901).split()[-13:])
    words = item.split()
    overlapping_rows = make_documents(
        f"{random_text(380, 2)} {item}",
        f"{item} {random_text(381, 3)}",
        item.replace("a", "A").replace(" ", "_\n"),
        " ".join(words[:12]),
        " ".join(words[12:]),
        f"{replace_words(item, 15)} short item",
        item.replace("é", "É"),
    )
    rows = [
        *edge_case_rows(),
        *overlapping_rows,
        {"doc_id": None, "text": item},
        overlapping_rows[2],
    ]
    docs_df = create_corpus_df(spark, rows, "n_words", "contaminated")
    benchmark_df = create_items_df(
        spark,
        (9, item),
        (9, item),
        (10, "Short item!"),
        (None, long_text_suffix),
        (11, None),
        (12, "?"),
    )
    report = measure_contamination(docs_df, benchmark_df).collect()
    assert same_rows(
        [row[:3:2] for row in report],
        [(id_, len(split_words(text))) for id_, text in document_keys(rows)],
    )
    assert same_rows(
        [
            (row.doc_id, row.n_hit, row.item_ids, row.contaminated)
            for row in report
            if row.n_hit or row.contaminated
        ],
        [
            (0, 20, ["9"], True),
            (1, 20, ["9"], False),
            (2, 20, ["9"], True),
            (2, 20, ["9"], True),
            (5, 17, ["10", "9"], True),
            (None, 20, ["9"], True),
            (1010, 13, [], False),
        ],
    )
    decontaminated_df = drop_contaminated(docs_df, benchmark_df)
    assert decontaminated_df.dtypes == docs_df.dtypes
    expected = [
        (doc_id, text)
        for doc_id, text in document_keys(rows)
        if doc_id not in (0, 2, 5) and text != item
    ]
    assert same_rows(
        document_keys(collect_and_check_passthrough(decontaminated_df)), expected
    )


def test_slop_matches_phrase_with_inserted_word(spark):
    words = random_text(13, 1).split()
    docs_df = create_corpus_df(
        spark, make_documents(" ".join([*words[:6], "inserted", *words[6:]]))
    )
    [row] = measure_contamination(
        docs_df,
        create_items_df(spark, (1, random_text(13, 1))),
        ContaminationRule(slop=1),
    ).collect()
    assert (row.n_hit, row.hit_spans) == (14, [(0, 14)])


def test_handles_empty_tables_and_texts(spark):
    assert (
        measure_contamination(
            create_corpus_df(spark, []), create_items_df(spark, (1, "word"))
        ).collect()
        == []
    )
    [row] = measure_contamination(
        create_corpus_df(spark, make_documents("")), create_items_df(spark)
    ).collect()
    assert row[2:] == (0, [], 0, [], False)


def test_job_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark"):
            conn.execute(
                f"CREATE VIEW {table} AS FROM read_parquet('{sample_dir}/{table}.parquet')"
            )
        expected = conn.sql(BENCHMARK_CONTAMINATION)
        report_df = queries.benchmark_contamination(spark, sample_dir)
        assert report_df.columns == expected.columns
        assert sorted(map(tuple, report_df.collect())) == sorted(expected.fetchall())
    assert not report_df.where("contaminated").isEmpty()
