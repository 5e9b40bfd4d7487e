"""Test that token ids round-trip losslessly through grammar-compressed shards."""

import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rosterlake.llm import chunks, queries, token_shards
from rosterlake.llm.grammar import Grammar, compress
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support import assert_rows_equal

TOKENIZER_PATH = chunks.resolve_tokenizer_path(queries.BYTE_TOKENIZER)
REFERENCE_TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)
ENCODER = token_shards._build_library_encoder(REFERENCE_TOKENIZER.to_str())


def expected_token_stream(rows):
    ids = [
        np.array(
            REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids + [0],
            "<u4",
        )
        for _, text in rows
    ]
    starts = accumulate(map(len, ids), initial=0)
    return [
        (row[0], start, len(tokens), tokens.tobytes())
        for row, start, tokens in zip(rows, starts, ids)
    ]


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 2, 70_000]), max_size=200),
    st.integers(-3, 200),
    st.integers(-3, 210),
)
def test_grammar_extract_matches_input_slice(ids, start, stop):
    grammar = Grammar.from_bytes(
        **compress(np.array(ids, np.int32), min_uses=2, min_gain=0).to_bytes()
    )
    assert len(grammar) == len(ids)
    assert grammar.extract(start, stop).tolist() == ids[max(start, 0) : max(stop, 0)]


def test_nested_rules_track_expanded_lengths():
    grammar = compress(np.array([7, 9] * 8), min_uses=2, min_gain=0)
    assert grammar.terminals.tolist() == [7, 9]
    assert grammar.rules.tolist() == [[0, 1], [2, 2], [3, 3]]
    assert (grammar.lengths.tolist(), grammar.sequence.tolist()) == ([2, 4, 8], [4, 4])


def test_grammar_supports_symbols_beyond_16_bits():
    ids = np.tile(np.random.default_rng(1).permutation(70_000), 6)
    grammar = Grammar.from_bytes(**compress(ids).to_bytes())
    assert len(grammar.sequence) < len(ids) / 50
    assert np.array_equal(grammar.extract(0, len(ids)), ids)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text(" \n\t'sa.,!1é  日", max_size=25), min_size=1, max_size=4))
def test_chunked_encoding_matches_reference_tokenizer(texts):
    ids, offsets = ENCODER(pa.array(texts))
    assert [tokens.tolist() for tokens in np.split(ids, offsets[1:-1])] == [
        REFERENCE_TOKENIZER.encode(text).ids for text in texts
    ]


def test_trailing_whitespace_encoding_is_independent_of_next_text():
    texts = ["", "\n\n", "1", "a  ", "", "b.", ""]
    ids, offsets = ENCODER(pa.array(texts))
    assert [tokens.tolist() for tokens in np.split(ids, offsets[1:-1])] == [
        REFERENCE_TOKENIZER.encode(text).ids for text in texts
    ]


def test_encoder_cache_is_bounded(monkeypatch):
    monkeypatch.setattr(chunks, "MEMO_ENTRIES", 100)
    for seed in range(10):
        assert (
            ENCODER(pa.array([prose(seed, 80)]))[0].tolist()
            == REFERENCE_TOKENIZER.encode(prose(seed, 80)).ids
        )
        assert len(ENCODER._memo) < 200


def test_incompatible_tokenizer_falls_back_to_unchunked_encoding():
    tokenizer_json = REFERENCE_TOKENIZER.to_str().replace(
        '"add_prefix_space":false', '"add_prefix_space":true'
    )
    ids, _ = token_shards._build_library_encoder(tokenizer_json)(
        pa.array(["one, two\nthree"])
    )
    assert (
        ids.tolist() == Tokenizer.from_str(tokenizer_json).encode("one, two\nthree").ids
    )


def test_edge_case_rows_are_stored_in_order_and_support_range_reads(spark, output_dir):
    rows = [
        (-5, "a"),
        (-5, "a"),
        (-5, "b"),
        *enumerate(EDGE_CASE_TEXTS),
        (2**40, prose(1, 60_000)),
        (None, "no id"),
    ]
    docs = with_clashing_columns(documents(spark, rows[::-1]))
    token_shards.write_token_shards(docs, output_dir, TOKENIZER_PATH, shard_bytes=40)
    expected = expected_token_stream(rows)
    assert_rows_equal(token_shards.read_documents(spark, output_dir), expected)

    range_rows = sorted(
        token_shards.read_token_range(spark, output_dir, 5, 900).collect()
    )
    assert len(range_rows) > 3 and range_rows[0].start == 5
    assert (
        b"".join(row.ids for row in range_rows)
        == b"".join(row[3] for row in expected)[4 * 5 : 4 * 900]
    )
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        token_shards.write_token_shards(docs, output_dir, TOKENIZER_PATH)


def test_empty_input_produces_empty_stream(spark, output_dir):
    token_shards.write_token_shards(documents(spark, []), output_dir, TOKENIZER_PATH)
    assert token_shards.read_documents(spark, output_dir).isEmpty()
    assert token_shards.read_token_range(spark, output_dir, 0, 10).isEmpty()


def test_sample_corpus_round_trips(spark, sample_dir):
    expected = expected_token_stream(
        sorted((row["doc_id"], row["text"]) for row in read_sample_rows(sample_dir))
    )
    assert_rows_equal(
        queries.token_stream(spark, sample_dir),
        [(*row[:3], zlib.crc32(row[3])) for row in expected],
    )
