"""Chunk-level tokenization with a cache, to avoid re-encoding repeated words.

A tokenizer splits text at predictable boundaries before applying merges, so text can be chunked at those boundaries
and the token ids of the chunks concatenated. Most chunks repeat, so their ids are kept in a bounded cache.
"""

import os
import string
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa

from rosterlake.llm.arrays import build_byte_mask, from_byte_buffer, to_byte_buffer

MEMO_ENTRIES = 800_000
MAX_CACHED_CHUNK_BYTES = 48

_CHUNKS_PER_CALL = 2048

_LETTERS = build_byte_mask(string.ascii_letters.encode())
_PUNCTUATION = build_byte_mask(b".,;:!?")
# Bytes that can start a whitespace character in UTF-8.
_WHITE_SPACE_LEAD_BYTES = build_byte_mask(bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3")

# The split pattern of tokenizers with an end-of-word suffix, and the normalizers that are safe to apply per chunk.
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], name))


def get_stage_steps(stage: dict | None) -> list[dict]:
    """Return the steps of a normalizer or pre-tokenizer config from a tokenizer file."""
    if stage is None:
        return []
    return stage.get("normalizers", stage.get("pretokenizers", [stage]))


class ChunkedEncoder:
    """Encode blocks of texts with `encode_chunks`, which converts UTF-8 to little-endian 32-bit token ids.

    If the tokenizer is not known to support chunking, each text is encoded as a single chunk.
    """

    def __init__(
        self, description: dict, encode_chunks: Callable[[list[bytes]], Iterable[bytes]]
    ) -> None:
        self._encode_chunks = encode_chunks
        self._may_cut = supports_chunking(description)
        self._memo: dict[bytes, bytes] = {}

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offset of each text."""
        data, text_offsets = to_byte_buffer(texts)
        is_boundary = (
            _find_safe_boundaries(data)
            if self._may_cut
            else np.zeros(len(data) + 1, bool)
        )
        # Trailing whitespace does not precede a word, regardless of how the next text starts.
        is_boundary[text_offsets[1:] - 1] = False
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = from_byte_buffer(data, boundaries).dictionary_encode()
        encoded = pa.array(
            self._packed_ids(chunks.dictionary.to_numpy(zero_copy_only=False)),
            pa.large_binary(),
        )
        ids, chunk_offsets = to_byte_buffer(encoded.take(chunks.indices))
        return (
            ids.view("<i4"),
            chunk_offsets[np.searchsorted(boundaries, text_offsets)] // 4,
        )

    def _packed_ids(self, chunks: Sequence[bytes]) -> list[bytes]:
        if len(self._memo) > MEMO_ENTRIES:
            self._memo.clear()
        encoded = list(map(self._memo.get, chunks))
        cache_misses = [i for i, ids in enumerate(encoded) if ids is None]
        for start in range(0, len(cache_misses), _CHUNKS_PER_CALL):
            indices = cache_misses[start : start + _CHUNKS_PER_CALL]
            for i, ids in zip(
                indices, self._encode_chunks([chunks[i] for i in indices])
            ):
                encoded[i] = ids
                if len(chunks[i]) <= MAX_CACHED_CHUNK_BYTES:
                    self._memo[chunks[i]] = ids
        return encoded


def starts_at_safe_boundary(chunk: bytes) -> bool:
    """Return whether it is safe to split before `chunk`, regardless of the preceding text."""
    return (
        len(chunk) > 1 and chunk[0] in b" \n" and not _WHITE_SPACE_LEAD_BYTES[chunk[1]]
    )


def supports_chunking(description: dict) -> bool:
    """Return whether the tokenizer is known to split at every boundary found by `_find_safe_boundaries`."""
    pre_tokenizers = get_stage_steps(description["pre_tokenizer"])
    if not pre_tokenizers or any(
        step.get("add_prefix_space") for step in pre_tokenizers
    ):
        return False
    first, *rest = pre_tokenizers
    return (
        (
            first == _WORD_SPLIT
            or (first["type"] == "ByteLevel" and first.get("use_regex", True))
        )
        and all(step["type"] == "ByteLevel" for step in rest)
        and all(
            step in _LOCAL_NORMALIZERS
            for step in get_stage_steps(description["normalizer"])
        )
        and all(_is_chunk_safe_token(token) for token in description["added_tokens"])
    )


def _find_safe_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the last space or newline before each word, and of punctuation directly after a letter."""
    is_boundary = np.zeros(len(data) + 1, bool)
    current_bytes, next_bytes = data[:-1], data[1:]
    whitespace_positions = np.flatnonzero(
        (current_bytes == ord(" ")) | (current_bytes == ord("\n"))
    )
    is_boundary[whitespace_positions] = ~_WHITE_SPACE_LEAD_BYTES[
        next_bytes[whitespace_positions]
    ]
    before_punctuation = np.flatnonzero(_PUNCTUATION.take(next_bytes))
    is_boundary[before_punctuation + 1] = _LETTERS[current_bytes[before_punctuation]]
    return is_boundary


def _is_chunk_safe_token(token: dict) -> bool:
    needs_context = (
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or token["normalized"]
    )
    return (
        not needs_context
        and not _find_safe_boundaries(
            np.frombuffer(f"{token['content']}a".encode(), np.uint8)
        )[1:].any()
    )
