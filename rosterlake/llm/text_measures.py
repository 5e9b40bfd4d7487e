"""Text quality metrics. Each function takes an Arrow array of texts and returns per-text counts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rosterlake.llm.arrays import (
    build_byte_mask,
    count_per_segment,
    factorize,
    to_byte_buffer,
    hash_pairs,
    hash_ngrams,
    counts_to_parent_indices,
    split_words,
)

REPEAT_WIDTH = 8

_SYMBOLS = build_byte_mask(b"#*$%&|<>")


def n_words(texts: pa.Array) -> np.ndarray:
    data, offsets = to_byte_buffer(texts)
    is_space = _is_white_space(data)
    is_boundary = np.concatenate([[True], is_space])
    is_boundary[offsets] = True
    return count_per_segment(is_boundary[:-1] & ~is_space, offsets)


def word_chars(texts: pa.Array) -> np.ndarray:
    """Count code points, excluding ASCII whitespace."""
    data, offsets = to_byte_buffer(texts)
    return pc.utf8_length(texts).to_numpy() - count_per_segment(
        _is_white_space(data), offsets
    )


def n_symbols(texts: pa.Array) -> np.ndarray:
    """Count characters typical of markup, tables and spam."""
    data, offsets = to_byte_buffer(texts)
    return count_per_segment(_SYMBOLS.take(data), offsets)


def n_capitals(texts: pa.Array) -> np.ndarray:
    """Count ASCII uppercase letters."""
    data, offsets = to_byte_buffer(texts)
    return count_per_segment((data >= ord("A")) & (data <= ord("Z")), offsets)


def n_dup_lines(texts: pa.Array) -> np.ndarray:
    """Count non-blank lines that duplicate an earlier line in the same text."""
    n_lines, n_distinct = line_counts(texts)
    return n_lines - n_distinct


def line_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines."""
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    is_nonblank = pc.binary_length(pc.ascii_ltrim_whitespace(lines)).to_numpy() > 0
    text_indices = counts_to_parent_indices(line_lists.value_lengths().to_numpy())[
        is_nonblank
    ]
    distinct_keys, _ = factorize(
        text_indices << 32 | lines.dictionary_encode().indices.to_numpy()[is_nonblank]
    )
    return np.bincount(text_indices, minlength=len(texts)), np.bincount(
        distinct_keys >> 32, minlength=len(texts)
    )


def n_doubled_words(texts: pa.Array) -> np.ndarray:
    """Count words that repeat the immediately preceding word."""
    words = split_words(texts)
    is_doubled = words.ids == np.roll(words.ids, 1)
    is_doubled[words.offsets[:-1][words.counts > 0]] = False
    return count_per_segment(is_doubled, words.offsets)


def n_repeat_words(texts: pa.Array) -> np.ndarray:
    """Count words covered by n-grams of `REPEAT_WIDTH` words that repeat within a text, including first occurrences."""
    words = split_words(texts)
    text_indices = counts_to_parent_indices(words.counts)
    text_word_hashes = hash_pairs(
        text_indices.astype(np.uint64), words.ids.astype(np.uint64) + np.uint64(1)
    )
    ngram_ends = np.flatnonzero(
        np.arange(len(text_indices)) - words.offsets[text_indices] >= REPEAT_WIDTH - 1
    )
    _, ngram_ids = factorize(
        hash_ngrams(text_word_hashes, words.counts, REPEAT_WIDTH)[ngram_ends]
    )
    repeated_ends = ngram_ends[np.bincount(ngram_ids)[ngram_ids] > 1]

    is_covered = np.zeros(len(text_indices), bool)
    for lag in range(REPEAT_WIDTH):
        is_covered[repeated_ends - lag] = True
    return count_per_segment(is_covered, words.offsets)


def _is_white_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
