"""Test the streaming BPE transducer against whole-word merging and the tokenizers library."""

from hashlib import sha256
from itertools import cycle, islice

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from rosterlake.llm import queries
from rosterlake.llm.bpe import BpeCodec, StreamingTokenizer
from rosterlake.llm.chunks import resolve_tokenizer_path
from rosterlake.llm.transducer import MergeTransducer
from rosterlake.session import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support import assert_rows_equal

TOKENIZER_NAMES = (queries.WORD_TOKENIZER, queries.BYTE_TOKENIZER)
REFERENCE_TOKENIZERS = {
    name: Tokenizer.from_file(resolve_tokenizer_path(name)) for name in TOKENIZER_NAMES
}
STREAMING_TOKENIZERS = {
    name: StreamingTokenizer(REFERENCE_TOKENIZERS[name].to_str())
    for name in TOKENIZER_NAMES
}


def reference_round_trip(name, text):
    ids = REFERENCE_TOKENIZERS[name].encode(text or "", add_special_tokens=False).ids
    return ids, REFERENCE_TOKENIZERS[name].decode(ids, skip_special_tokens=False)


def apply_merges_sequentially(merges, tokens):
    for left, right, merged_id in merges:
        merged = []
        for token in tokens:
            if merged and (merged[-1], token) == (left, right):
                merged[-1] = merged_id
            else:
                merged.append(token)
        tokens = merged
    return tokens


@settings(deadline=None, max_examples=300)
@given(st.randoms(use_true_random=True))
def test_lookahead_is_sufficient_for_any_merge_list(rng):
    pair_to_id = {}
    for _ in range(rng.randrange(10)):
        n_tokens = 2 + len(pair_to_id)
        pair_to_id.setdefault(
            (rng.randrange(n_tokens), rng.randrange(n_tokens)), n_tokens
        )
    merges = [(*pair, merged_id) for pair, merged_id in pair_to_id.items()]
    symbols = rng.choices([0, 1], k=600)
    assert list(MergeTransducer(merges).encode(symbols)) == apply_merges_sequentially(
        merges, symbols
    )


def test_lookahead_equals_merge_chain_length():
    transducer = MergeTransducer([(3, 4, 10), (2, 3, 11), (1, 2, 12), (0, 1, 13)])
    assert transducer.lookahead == 4
    assert list(transducer.encode([0, 1, 2, 3])) == [13, 11]
    assert list(transducer.encode([0, 1, 2, 3, 4])) == [0, 12, 10]


def test_emits_tokens_from_unbounded_input():
    assert (
        list(islice(MergeTransducer([(0, 1, 2), (2, 2, 3)]).encode(cycle([0, 1])), 50))
        == [3] * 50
    )


def test_rejects_non_streamable_tokenizers(spark, tmp_path):
    with pytest.raises(ValueError, match="used before"):
        MergeTransducer([(2, 0, 3), (0, 1, 2)])
    Tokenizer(models.WordLevel({"a": 0}, "a")).save(str(tmp_path / "words.json"))
    with pytest.raises(ValueError, match="byte-level BPE"):
        BpeCodec(spark, str(tmp_path / "words.json"))


@pytest.mark.parametrize("name", TOKENIZER_NAMES)
@settings(deadline=None, max_examples=200)
@given(text=st.text() | st.text(" \n'sAΣ.,1é "))
def test_round_trip_matches_reference_tokenizer(name, text):
    ids = STREAMING_TOKENIZERS[name].encode(pa.array([text]))
    assert (
        ids[0].as_py(),
        STREAMING_TOKENIZERS[name].decode(ids)[0].as_py(),
    ) == reference_round_trip(name, text)


@settings(deadline=None)
@given(st.lists(st.integers(0, 300)))
def test_incremental_decoding_handles_split_and_invalid_utf8(ids):
    decoder = STREAMING_TOKENIZERS[queries.BYTE_TOKENIZER].decoder()
    text = (
        "".join(decoder.feed(np.array([token_id])) for token_id in ids)
        + decoder.finish()
    )
    assert text == REFERENCE_TOKENIZERS[queries.BYTE_TOKENIZER].decode(ids)


@pytest.mark.parametrize("name", TOKENIZER_NAMES)
def test_spark_codec_matches_reference_on_edge_cases(spark, name):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(1, 40_000),
        "".join(filter(str.isalpha, prose(2, 8000))),
        "a" * 5000,
    ]
    codec = BpeCodec(spark, resolve_tokenizer_path(name))
    docs_df = with_clashing_columns(documents(spark, texts))
    round_trip_df = docs_df.select(codec.encode("text").alias("ids")).select(
        "ids", codec.decode("ids")
    )
    assert [tuple(row) for row in round_trip_df.collect()] == [
        reference_round_trip(name, text) for text in texts
    ]
    assert docs_df.limit(0).select(codec.round_trip("text")).isEmpty()


def test_handles_null_or_unknown_ids_and_invalid_utf8(spark):
    codec = BpeCodec(spark, resolve_tokenizer_path(queries.BYTE_TOKENIZER))
    ids_df = create_local_dataframe(
        spark, [(None,), ([],), ([64, None, -1, 10**6, 65],)], "ids array<int>"
    )
    assert_rows_equal(ids_df.select(codec.decode("ids")), [("",), ("",), ("ab",)])
    decoded_df = spark.range(1).select(
        codec.round_trip(F.expr("string(x'61FF62')"))["decoded"]
    )
    assert_rows_equal(decoded_df, [("a�b",)])


def test_sample_corpus_digests_match_reference_tokenizer(spark, sample_dir):
    def compute_digests(row):
        ids, decoded = reference_round_trip(queries.WORD_TOKENIZER, row["text"])
        texts = " ".join(map(str, ids)), decoded
        return (
            row["doc_id"],
            len(ids),
            *(sha256(text.encode()).hexdigest() for text in texts),
        )

    assert_rows_equal(
        queries.bpe_round_trip(spark, sample_dir),
        map(compute_digests, read_sample_rows(sample_dir)),
    )
