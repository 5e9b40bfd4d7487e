"""Executor-side helpers shared by the corpus operators for processing text blocks as flat word and hash arrays."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Maximum bytes of text a task processes at a time. A single larger text gets its own block.
BLOCK_BYTES = 4 << 20

# Odd 64-bit multipliers: the golden ratio, and the first constant of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


class TokenizedTexts(NamedTuple):
    """Flattened, dictionary-encoded words of several texts. Text `i` has `vocabulary[ids[offsets[i]:offsets[i + 1]]]`."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    ids = encoded.indices.to_numpy()
    offsets = word_lists.offsets.to_numpy()
    # Leading or trailing whitespace produces an empty token.
    empty_indices = np.flatnonzero(ids == encoded.dictionary.index("").as_py())
    return TokenizedTexts(
        encoded.dictionary,
        np.delete(ids, empty_indices),
        offsets - np.searchsorted(empty_indices, offsets),
    )


def iter_text_blocks(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[slice]:
    return split_by_size(pc.binary_length(texts).to_numpy(), block_bytes)


def split_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most `limit`. An oversized item gets its own slice."""
    offsets, start = counts_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes, and each text's start offset plus the final end offset."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array by splitting `data` at `offsets`. Inverse of `to_byte_buffer`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_varints(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Varint-encode each segment between `offsets` as a binary value: 7 data bits and a continuation bit per byte."""
    multibyte_indices = np.flatnonzero(values >> 7)
    sizes = np.ones(len(values), np.int64)
    sizes[multibyte_indices] = np.searchsorted(
        1 << np.arange(0, 63, 7), values[multibyte_indices], "right"
    )
    byte_offsets = counts_to_offsets(sizes)
    data = np.empty(byte_offsets[-1], np.uint8)
    data[byte_offsets[1:] - 1] = values & 127
    high_bits = values[multibyte_indices] >> 7
    positions = byte_offsets[multibyte_indices + 1] - 2
    while len(high_bits):
        data[positions] = high_bits & 127 | 128
        high_bits, positions = (
            high_bits[high_bits > 127] >> 7,
            positions[high_bits > 127] - 1,
        )
    return from_byte_buffer(data, byte_offsets[offsets])


def from_varints(encoded: pa.Array) -> np.ndarray:
    """Decode varint segments into one flat integer array."""
    data, _ = to_byte_buffer(encoded)
    end_positions = np.flatnonzero(data < 128)
    values = data[end_positions].astype(np.int64)
    pending = np.flatnonzero(data[end_positions - 1] >= 128)
    lookback = 1
    while len(pending):
        values[pending] |= (data[end_positions[pending] - lookback] & 127).astype(
            np.int64
        ) << 7 * lookback
        lookback += 1
        pending = pending[data[end_positions[pending] - lookback] >= 128]
    return values


def build_byte_mask(byte_values: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table for membership in `byte_values`."""
    return np.isin(np.arange(256), list(byte_values))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_parent_indices(counts: np.ndarray) -> np.ndarray:
    """Return each item's segment index, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(counts)), counts)


def count_per_segment(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values of `mask` in each segment between `offsets`."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in order of first occurrence, and each input value's index into them."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def hash_strings(values: pa.Array) -> np.ndarray:
    byte_strings = values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(values)
    )


def hash_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two arrays of 64-bit hashes elementwise into order-sensitive 64-bit hashes."""
    mixed = left * _GOLDEN_RATIO_64
    mixed += right
    mixed ^= mixed >> np.uint64(31)
    mixed *= _SPLITMIX_MULTIPLIER
    return mixed


def hash_ngrams(hashes: np.ndarray, counts: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash the n-gram of `ngram_size` words ending at each word, zero-padding at the start of each text."""
    starts = counts_to_offsets(counts)[:-1][counts > 0]
    ngram_hashes = hashes
    for _ in range(ngram_size - 1):
        prefix_hashes = np.roll(ngram_hashes, 1)
        prefix_hashes[starts] = 0
        ngram_hashes = hash_pairs(prefix_hashes, hashes)
    return ngram_hashes
