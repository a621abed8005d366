"""Batch-encode texts to token ids, calling the tokenizer only for words that are not cached."""

from itertools import product
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from promotide.llm.arrays import lengths_to_offsets
from promotide.llm.text import Texts, binary_array, build_byte_lookup, iter_chunk_slices

_ID_LIST_TYPE = pa.list_(pa.uint32())
_WORDS_PER_CALL = 512
_PROBE_TEXT = " A probe's  words,\twith\n\n12 3 kinds\r\nof\x0bwhite\x0cspace . ́é\n"
_PUNCTUATION = ".,;:!?"
_PUNCTUATION_BYTES = build_byte_lookup(f"[{_PUNCTUATION}]".encode())
_LETTER_BYTES = build_byte_lookup(rb"[A-Za-z]")


def _splits_punctuation(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    pairs = map("".join, product(ascii_letters, _PUNCTUATION))
    return pre_tokenizer is not None and all(
        len(pre_tokenizer.pre_tokenize_str(pair)) == 2 for pair in pairs
    )


def _separate_punctuation(texts: Texts) -> pa.Array:
    """Insert a space between a letter and trailing punctuation so that "end" and "end." share a cache entry."""
    insert_positions = (
        np.flatnonzero(
            texts.mask(_LETTER_BYTES)[:-1] & texts.mask(_PUNCTUATION_BYTES)[1:]
        )
        + 1
    )
    spaced_bytes = np.insert(
        np.frombuffer(texts.raw, np.uint8), insert_positions, ord(" ")
    )
    return binary_array(
        spaced_bytes, texts.bounds + np.searchsorted(insert_positions, texts.bounds)
    ).view(pa.string())


def _word_ends(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return a mask of end-of-word token ids, or None unless the vocabulary has one for every possible byte."""
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    vocabulary = tokenizer.get_vocab()
    if not suffix or any(
        byte + suffix not in vocabulary for byte in ByteLevel.alphabet()
    ):
        return None
    is_word_end = np.zeros(max(vocabulary.values()) + 1, bool)
    is_word_end[
        [token_id for token, token_id in vocabulary.items() if token.endswith(suffix)]
    ] = True
    return is_word_end


class Encoder:
    """Produces the ids of ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    If the tokenizer discards whitespace, texts are encoded word by word, and the ids of up to
    ``cached_words`` frequent words are cached. Otherwise, whole texts are passed to the tokenizer.
    """

    def __init__(self, definition: str, cached_words: int = 1_000_000):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._capacity = cached_words
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], _ID_LIST_TYPE)
        self._uses = np.zeros(0, np.int64)
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._marks_apart, self._word_ends = _splits_punctuation(
            self._tokenizer
        ), _word_ends(self._tokenizer)
        probe = pa.array([" ".join([_PROBE_TEXT, *added_tokens])])
        self._by_word = np.array_equal(
            self._encode_texts(probe).flatten(), self._encode_by_word(probe)[0]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets, treating nulls as empty texts."""
        texts = texts.cast(pa.string()).fill_null("")
        if self._by_word:
            return self._encode_by_word(texts)
        ids = self._encode_texts(texts)
        return ids.flatten().to_numpy(), lengths_to_offsets(
            ids.value_lengths().to_numpy()
        )

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._marks_apart and len(texts):
            texts = pa.concat_arrays(
                [
                    _separate_punctuation(Texts.of(texts[rows]))
                    for rows in iter_chunk_slices(texts)
                ]
            )
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.flatten().dictionary_encode()
        ids = self._look_up(
            dict_encoded.dictionary, np.bincount(dict_encoded.indices.to_numpy())
        ).take(dict_encoded.indices)
        word_bounds = lengths_to_offsets(ids.value_lengths().to_numpy())
        return (
            ids.flatten().to_numpy(),
            word_bounds[lengths_to_offsets(words.value_lengths().to_numpy())],
        )

    def _look_up(self, words: pa.Array, word_counts: np.ndarray) -> pa.Array:
        if len(self._words) > self._capacity:
            frequent_indices = np.sort(
                np.argsort(-self._uses)[: self._capacity * 3 // 4]
            )
            self._words, self._ids = self._words.take(frequent_indices), self._ids.take(
                frequent_indices
            )
            self._uses = self._uses[frequent_indices]
        # Hashing the few queried words and scanning the cache is cheaper than the reverse.
        query_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_hits = np.flatnonzero(query_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[query_indices[cache_hits]] = cache_hits
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        self._ids = pa.concat_arrays(
            [self._ids, self._encode_words(words.take(cache_misses))]
        )
        self._words = pa.concat_arrays([self._words, words.take(cache_misses)])
        self._uses = np.append(self._uses, np.zeros(len(cache_misses), np.int64))
        self._uses[cache_indices] += word_counts
        return self._ids.take(cache_indices)

    def _encode_texts(self, texts: pa.Array) -> pa.Array:
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False)
            for text in texts.to_pylist()
        )
        return pa.array(
            [np.array(encoding.ids, np.uint32) for encoding in encodings], _ID_LIST_TYPE
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        use_fast_path = pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False) & (
            self._word_ends is not None
        )
        fast_indices = np.flatnonzero(use_fast_path)
        fallback_indices = np.flatnonzero(~use_fast_path)
        ids = [pa.array([], _ID_LIST_TYPE)]
        for indices, encode in (
            (fast_indices, self._encode_joined),
            (fallback_indices, self._encode_tracked),
        ):
            selected_words = words.take(indices).to_numpy(zero_copy_only=False).tolist()
            ids += [
                encode(selected_words[start : start + _WORDS_PER_CALL])
                for start in range(0, len(selected_words), _WORDS_PER_CALL)
            ]
        return pa.concat_arrays(ids).take(
            np.argsort(np.append(fast_indices, fallback_indices))
        )

    def _encode_joined(self, words: list[str]) -> pa.Array:
        """Encode the words as one text without offset tracking, then split at end-of-word tokens.

        Falls back to ``_encode_tracked`` if a word produces several end-of-word tokens.
        """
        [encoding] = self._tokenizer.encode_batch_fast(
            [" ".join(words)], add_special_tokens=False
        )
        ids = np.array(encoding.ids, np.uint32)
        ends = np.flatnonzero(self._word_ends[ids]) + 1
        if len(ends) != len(words):
            return self._encode_tracked(words)
        return pa.ListArray.from_arrays(np.append(0, ends), ids)

    def _encode_tracked(self, words: list[str]) -> pa.Array:
        """Encode pre-tokenized words and group the token ids by the tokenizer's ``word_ids``."""
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        counts = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(counts), np.array(encoding.ids, np.uint32)
        )
