"""Tests for bit-plane compression, the encoder's word cache and token store round trips."""

import os
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from promotide.llm import queries
from promotide.llm.bit_planes import compress_block, decompress_block
from promotide.llm.corpus import read_table
from promotide.llm.token_encoding import Encoder
from promotide.llm.token_store import write_token_store
from tests.llm.corpora import (
    create_corpus_df,
    make_documents,
    edge_case_rows,
    random_text,
)


def tokenizer_file(name="word_bpe_49k.json"):
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


def expected_documents(rows):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    start = 0
    for row in sorted(
        rows,
        key=lambda row: (
            row["doc_id"] is not None,
            row["doc_id"],
            (row["text"] or "").encode(),
        ),
    ):
        ids = [*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 2]
        yield row["doc_id"], start, len(ids), np.array(ids, "<u4").tobytes()
        start += len(ids)


def stored_documents(documents_df):
    return [tuple(row) for row in documents_df.orderBy("start").collect()]


@pytest.mark.parametrize("plane_bits", [1, 8])
@pytest.mark.parametrize(
    "largest, bits", [(0, 1), (255, 8), (256, 9), (49_407, 16), (2**32 - 1, 32)]
)
def test_plane_compression_round_trip(plane_bits, largest, bits):
    ids = np.append(
        np.random.default_rng(0).integers(0, largest + 1, 1002), largest
    ).astype(np.uint32)
    frames = compress_block(ids, plane_bits, level=3)
    assert len(frames) == -(-bits // plane_bits)
    assert (decompress_block(frames, plane_bits, len(ids)) == ids).all()


def test_decompress_raises_on_corrupted_plane():
    [frame_bytes] = compress_block(
        np.random.default_rng(0).integers(0, 256, 500, np.uint32), 8, level=3
    )
    # One byte is corrupted on purpose.
    corrupted_frame = (
        frame_bytes[:100] + bytes([frame_bytes[100] ^ 1]) + frame_bytes[101:]
    )
    with pytest.raises(zstandard.ZstdError):
        decompress_block([corrupted_frame], 8, 500)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_tokenizer_on_cache_overflow(name):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    rng = random.Random(0)
    encoder = Encoder(tokenizer.to_str(), cached_words=40)
    parts = [
        *"abcÉΣİ'sd12.,! \t\n\r\x0b\x0c\x1c\x85  ́\x00😀",
        "  ",
        "<|endoftext|>",
        "'ll",
    ]
    for _ in range(12):
        texts = [
            None,
            "",
            *("".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(60)),
        ]
        ids, offsets = encoder.encode(pa.array(texts))
        for text, actual_ids in zip(texts, np.split(ids, offsets[1:-1]), strict=True):
            assert (
                actual_ids.tolist()
                == tokenizer.encode(text or "", add_special_tokens=False).ids
            ), text


@pytest.mark.parametrize(
    "variant", ["as it is", "marks stay on words", "a mark inside an added token"]
)
def test_plain_word_fast_paths_match_tokenizer(variant):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    if variant == "marks stay on words":
        tokenizer.pre_tokenizer = WhitespaceSplit()
    if variant == "a mark inside an added token":
        tokenizer.add_tokens(["etc."])
    encoder = Encoder(tokenizer.to_str())
    typical_texts = [
        "The end",
        ". Ends, ends... etc. it's!?'s a.b,c",
        random_text(1500, 1).replace("a ", "a, "),
        "é. 1.",
    ]
    # The city name is all letters, but splits into three pre-tokens after lowercasing.
    for texts in (typical_texts, ["new İstanbul words"]):
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            actual_ids.tolist() for actual_ids in np.split(ids, offsets[1:-1])
        ] == expected


@pytest.mark.parametrize("planes, block_ids", [("byte", 1 << 16), ("bit", 1001)])
def test_edge_case_rows_round_trip_in_order(spark, tmp_path, planes, block_ids):
    rows = [
        *edge_case_rows(),
        *make_documents(*(random_text(seed * 7, seed) for seed in range(40))),
    ]
    documents_df = create_corpus_df(spark, rows, "part", "planes")
    store = write_token_store(
        documents_df,
        str(tmp_path),
        tokenizer_file(),
        end_id=2,
        planes=planes,
        block_ids=block_ids,
    )
    expected = list(expected_documents(rows))
    assert stored_documents(store.documents()) == expected
    assert stored_documents(store.documents((17, 23))) == [
        row for row in expected if row[0] in range(17, 24)
    ]
    assert store.documents((5000, 6000)).isEmpty()

    index_pdf = store.chunk_index().orderBy("start").toPandas()
    assert index_pdf["start"].tolist() == [0, *index_pdf["n_ids"].cumsum()[:-1]]
    assert (
        index_pdf.loc[index_pdf["part"].duplicated(keep="last"), "n_ids"] == block_ids
    ).all()
    assert index_pdf["plane_bytes"].map(sum).sum() < 2.3 * index_pdf["n_ids"].sum()


def test_empty_input_creates_empty_store_and_overwrite_raises(spark, tmp_path):
    assert (
        write_token_store(
            create_corpus_df(spark, []), str(tmp_path), tokenizer_file(), end_id=2
        )
        .documents()
        .collect()
        == []
    )
    with pytest.raises(Exception, match="already exists"):
        write_token_store(
            create_corpus_df(spark, []), str(tmp_path), tokenizer_file(), end_id=2
        )


def test_job_returns_expected_checksums_for_sample_documents(spark, sample_dir):
    rows = read_table(spark, sample_dir, "documents").collect()
    expected = [
        (*metadata, zlib.crc32(ids)) for *metadata, ids in expected_documents(rows)
    ]
    assert stored_documents(queries.stored_token_digests(spark, sample_dir)) == expected
