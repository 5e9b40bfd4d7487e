"""End-to-end tests that every corpus pipeline stage is reflected in the final output."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from rosterlake.llm import queries
from rosterlake.llm.chunks import resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, with_clashing_columns, split_words

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)


def to_arrow_table(rows):
    return pa.Table.from_pylist(
        [dict(zip(("doc_id", "text", "source"), row)) for row in rows], SCHEMA
    )


def run_pipeline(spark, data_dir, rows):
    pq.write_table(to_arrow_table(rows), data_dir / "documents.parquet")
    return corpus_pipeline.run(spark, str(data_dir)).collect()


def line(seed):
    return " ".join(split_words(prose(seed, 100)))


def test_pipeline_applies_every_stage(spark, tmp_path):
    rows = [
        (0, " | ".join(split_words(line(0))), "b"),
        (1, line(1), "a"),
        (2, line(2), "a"),
        (3, f"{line(1)}!\n{line(3)}", "b"),
        (4, line(3), "b"),
        (5, f"{line(3)} and some more", "b"),
        (None, None, None),
    ]
    encoded = run_pipeline(spark, tmp_path, rows)
    # Three 100-word documents remain, and source b has twice the weight of source a.
    assert Counter(row.doc_id for row in encoded) in ({1: 1, 3: 2}, {2: 1, 3: 2})
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.WORD_TOKENIZER))
    assert all(
        row.ids == tokenizer.encode(line(row.doc_id)).ids
        and row.n_tokens == len(row.ids)
        for row in encoded
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert run_pipeline(spark, tmp_path, []) == []


@pytest.mark.parametrize(
    ("name", "ids"),
    [
        ("quality_rules", {20, 21, None}),
        ("line_dedup", {*range(len(EDGE_CASE_TEXTS)), 20, 21, None} - {5}),
        ("near_dedup", {*range(len(EDGE_CASE_TEXTS)), 20, 21, None} - {5}),
        ("mix_sources", {*range(4, len(EDGE_CASE_TEXTS)), 20, 21, None}),
        ("bpe_encoding", {*range(len(EDGE_CASE_TEXTS)), 20, 21, None}),
    ],
)
def test_each_stage_handles_edge_case_rows(spark, name, ids):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, line(1)),
        (20, line(1)),
        (None, line(2)),
        (21, prose(3, 30_000), "long"),
    ]
    docs = with_clashing_columns(spark.createDataFrame(to_arrow_table(rows)))
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, "unused")
    assert {row.doc_id for row in result.collect()} == ids
    assert name == "bpe_encoding" or result.dtypes == docs.dtypes
