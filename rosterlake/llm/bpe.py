"""Column functions that encode and decode with a byte-level BPE tokenizer file, through a streaming transducer.

They add no shuffle. Only the tokenizer file is broadcast, and a worker's memory does not grow with the corpus. The
file's own normalizer and pre-tokenizer find the words; all merging and decoding is done by `transducer`.
"""

import json
import re
from collections.abc import Iterator
from itertools import chain, pairwise
from pathlib import Path
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rosterlake.llm.arrays import split_by_size, counts_to_offsets
from rosterlake.llm.chunks import ChunkedEncoder, get_stage_steps
from rosterlake.llm.frames import cache_per_worker, apply_text_udf
from rosterlake.llm.transducer import MergeTransducer, TextDecoder

_IDS_PER_FEED = 1 << 16
_IDS_PER_BLOCK = 1 << 20


class BpeCodec:
    """Encode and decode like the `tokenizers` library, without adding special tokens, truncating or padding.

    A special token that appears literally in the text is encoded as its id. Null or empty text encodes to an empty
    array, and a null or empty array decodes to an empty string. Rows are processed independently, so duplicate rows,
    extra columns and empty tables need no special handling. Encoding time is linear in word length. The constructor
    raises `ValueError` if the transducer cannot reproduce the tokenizer.
    """

    def __init__(self, spark: SparkSession, tokenizer_path: str) -> None:
        description = Path(tokenizer_path).read_text("utf-8")
        _check_supported(json.loads(description))
        self._tokenizer = cache_per_worker(spark, StreamingTokenizer, description)

    def encode(self, text: Column | str) -> Column:
        get_tokenizer = self._tokenizer
        return apply_text_udf(
            lambda texts: get_tokenizer().encode(texts), "array<int>", text
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text, skipping null and out-of-vocabulary ids."""
        get_tokenizer = self._tokenizer

        @F.arrow_udf("string")
        def decode_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for id_lists in batches:
                for block in split_by_size(_list_lengths(id_lists), _IDS_PER_BLOCK):
                    yield get_tokenizer().decode(id_lists[block])

        return decode_blocks(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of token `ids` and their `decoded` text, computed in a single UDF."""
        get_tokenizer = self._tokenizer

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = get_tokenizer().encode(texts)
            return pa.StructArray.from_arrays(
                [ids, get_tokenizer().decode(ids)], ["ids", "decoded"]
            )

        return apply_text_udf(encode_and_decode, "ids array<int>, decoded string", text)


class StreamingTokenizer:
    """A worker-local tokenizer built from the JSON in a tokenizer file."""

    def __init__(self, description: str) -> None:
        config = json.loads(description)
        hf_tokenizer = Tokenizer.from_str(description)
        model = config["model"]
        byte_decoder = _build_byte_decoder()
        self._normalize = (
            hf_tokenizer.normalizer.normalize_str if config["normalizer"] else str
        )
        self._split = hf_tokenizer.pre_tokenizer.pre_tokenize_str
        self._transducer = _build_transducer(model)
        self._inner_ids = {char: model["vocab"][char] for char in byte_decoder}
        self._final_ids = {
            char: model["vocab"][char + _get_end_of_word_suffix(model)]
            for char in byte_decoder
        }
        self._special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._chunked = ChunkedEncoder(
            config, lambda chunks: map(self._encode_chunk, chunks)
        )

        # Without a decoder, a tokenizer joins its raw tokens with spaces.
        self._separator = b"" if config["decoder"] else b" "
        id_to_token = {
            token_id: token
            for token, token_id in (model["vocab"] | self._special_ids).items()
        }
        token_bytes = [b""] * (max(id_to_token) + 1)
        for token_id, token in id_to_token.items():
            is_byte_level = config["decoder"] and all(
                char in byte_decoder for char in token
            )
            token_bytes[token_id] = self._separator + (
                bytes(map(byte_decoder.get, token)) if is_byte_level else token.encode()
            )
        self._spellings = pa.array(token_bytes, pa.large_binary())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        ids, offsets = self._chunked(texts)
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        decoder = self.decoder()
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        texts = []
        for start, stop in pairwise(
            counts_to_offsets(_list_lengths(id_lists)).tolist()
        ):
            batches = (
                ids[offset : min(offset + _IDS_PER_FEED, stop)]
                for offset in range(start, stop, _IDS_PER_FEED)
            )
            texts.append("".join(map(decoder.feed, batches)) + decoder.finish())
        return pa.array(texts, pa.string())

    def decoder(self) -> TextDecoder:
        return TextDecoder(self._spellings, len(self._separator))

    def _encode_chunk(self, chunk: bytes) -> bytes:
        ids = []
        for i, segment in enumerate(self._special.split(chunk.decode())):
            if i % 2:
                ids.append(self._special_ids[segment])
                continue
            for word, _ in self._split(self._normalize(segment)):
                symbols = chain(
                    map(self._inner_ids.get, word[:-1]), (self._final_ids[word[-1]],)
                )
                ids.extend(self._transducer.encode(symbols))
        return pack(f"<{len(ids)}i", *ids)


def _list_lengths(lists: pa.ListArray) -> np.ndarray:
    return lists.value_lengths().fill_null(0).to_numpy()


def _build_byte_decoder() -> dict[str, int]:
    """Map byte-level vocabulary characters to bytes. Printable Latin-1 maps to itself; the rest start at U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(0x100)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(0x100 + i): byte for i, byte in enumerate(non_printable)
    }


def _get_end_of_word_suffix(model: dict) -> str:
    return model.get("end_of_word_suffix") or ""


def _build_transducer(model: dict) -> MergeTransducer:
    vocab = model["vocab"]
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    return MergeTransducer(
        [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
    )


def _check_supported(description: dict) -> None:
    model = description["model"]
    pre_tokenizers = get_stage_steps(description["pre_tokenizer"])
    token_options = ("lstrip", "rstrip", "single_word", "normalized")
    is_supported = (
        model["type"] == "BPE"
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        and [step["type"] for step in pre_tokenizers[-1:]] == ["ByteLevel"]
        and all(
            char + suffix in model["vocab"]
            for char in _build_byte_decoder()
            for suffix in ("", _get_end_of_word_suffix(model))
        )
        and (
            description["decoder"] is None
            or description["decoder"]["type"] == "ByteLevel"
        )
        and not any(
            token[option]
            for token in description["added_tokens"]
            for option in token_options
        )
    )
    if not is_supported:
        raise ValueError(
            "Only plain byte-level BPE with literal special tokens can be streamed."
        )
    _build_transducer(model)
