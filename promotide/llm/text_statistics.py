"""Per-text counts and the features derived from them for the quality model."""

from collections.abc import Mapping

import numpy as np

from promotide.llm.arrays import (
    lengths_to_offsets,
    mark_duplicate_runs,
    lengths_to_parent_indices,
    ragged_range,
    mark_run_starts,
    salt_hashes,
    hash_sequences,
)
from promotide.llm.text import Texts, Tokens, build_byte_lookup

REPEAT_WINDOW = 3

_WORD_BYTES = build_byte_lookup(rb"[^\x20\x09-\x0d]")
_LINE_BYTES = build_byte_lookup(rb"[^\n]")
_CONTINUATION_BYTES = build_byte_lookup(rb"[\x80-\xbf]")
_SENTENCE_END_BYTES = build_byte_lookup(rb"[.!?\"']")
_CHARACTER_CLASSES = {
    "n_symbols": build_byte_lookup(rb"[#*$%&|<>]"),
    "n_capitals": build_byte_lookup(rb"[A-Z]"),
    "n_digits": build_byte_lookup(rb"[0-9]"),
    "n_punctuation": build_byte_lookup(rb"[!-/:-@\[-`{-~]"),
}

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_distinct_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    "n_sentence_lines",
    *_CHARACTER_CLASSES,
)

# Most model features are ratios of two counts, listed as (numerator, denominator).
_RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "sentence_line_share": ("n_sentence_lines", "n_lines"),
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
}
FEATURES = ("n_words", "word_variety", *_RATIOS)


def _sum_per_text(values: np.ndarray, tokens: Tokens) -> np.ndarray:
    return np.diff(lengths_to_offsets(values)[tokens.bounds])


def _sort_into_runs(
    hashes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a sort order that groups equal hashes from the same text, and a mask of the run starts."""
    keys = salt_hashes(hashes, lengths_to_parent_indices(counts))
    order = np.argsort(keys)
    return order, mark_run_starts(keys[order])


def _mark_distinct(hashes: np.ndarray, tokens: Tokens) -> np.ndarray:
    order, is_run_start = _sort_into_runs(hashes, tokens.counts)
    is_distinct = np.empty(len(hashes), bool)
    is_distinct[order] = is_run_start
    return is_distinct


def _mark_repeated_windows(hashes: np.ndarray, words: Tokens) -> np.ndarray:
    counts = np.maximum(words.counts - REPEAT_WINDOW + 1, 0)
    starts = ragged_range(words.bounds[:-1], counts)
    order, is_run_start = _sort_into_runs(
        hash_sequences(hashes, starts, starts + REPEAT_WINDOW), counts
    )
    is_repeated = np.zeros(len(hashes), bool)
    is_repeated[
        starts[order[mark_duplicate_runs(is_run_start)], None]
        + np.arange(REPEAT_WINDOW)
    ] = True
    return is_repeated


def compute_text_counts(texts: Texts) -> dict[str, np.ndarray]:
    """Compute the ``COUNT_COLUMNS`` for each text.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. Lines are split on line
    feeds and counted only if they contain a word; ``n_dup_lines`` counts duplicates of an earlier line.
    ``n_repeat_words`` counts the words covered by a word trigram that occurs more than once in the text.
    """
    words = texts.runs(_WORD_BYTES)
    lines = texts.runs(_LINE_BYTES)
    hashes = words.hashes()
    words_to_line_end = np.searchsorted(words.starts, lines.ends)
    has_word = words_to_line_end > np.searchsorted(words.starts, lines.starts)
    is_sentence = has_word.copy()
    is_sentence[has_word] = texts.mask(_SENTENCE_END_BYTES)[
        words.ends[words_to_line_end[has_word] - 1] - 1
    ]
    return {
        "n_words": words.counts,
        "word_chars": _sum_per_text(words.ends - words.starts, words)
        - texts.count(_CONTINUATION_BYTES),
        "n_distinct_words": _sum_per_text(_mark_distinct(hashes, words), words),
        "n_repeat_words": _sum_per_text(_mark_repeated_windows(hashes, words), words),
        "n_lines": _sum_per_text(has_word, lines),
        "n_dup_lines": _sum_per_text(
            has_word & ~_mark_distinct(lines.hashes(), lines), lines
        ),
        "n_sentence_lines": _sum_per_text(is_sentence, lines),
        **{
            name: texts.count(byte_lookup)
            for name, byte_lookup in _CHARACTER_CLASSES.items()
        },
    }


def build_feature_matrix(counts: Mapping[str, np.ndarray]) -> np.ndarray:
    """Build a matrix with one column per entry in ``FEATURES``. Ratios with a zero denominator are zero."""
    # Use Herdan's C, since a plain type-token ratio would make every very long text look repetitive.
    word_variety = np.log(counts["n_distinct_words"] + 1) / np.log(
        counts["n_words"] + 2
    )
    ratios = [
        counts[numerator] / np.maximum(counts[denominator], 1)
        for numerator, denominator in _RATIOS.values()
    ]
    return np.column_stack([counts["n_words"], word_variety, *ratios])
