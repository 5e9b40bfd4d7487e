"""Test Merkle tree hashes against a pure Python reference, along with tree similarity and edit detection."""

import re
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from rosterlake.llm.merkle import tree_similarity, locate_edits, build_merkle_tree
from rosterlake.session import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    is_native,
    prose,
    with_clashing_columns,
)
from tests.support import assert_rows_equal


def root_of(text):
    def hash_node(node_type, parts):
        return sha256(f"{node_type}:{''.join(parts)}".encode()).hexdigest()

    sections = [[]]
    for line in (text or "").split("\n"):
        sections[-1].append(
            hash_node(
                "paragraph",
                (
                    hash_node("sentence", sentence)
                    for sentence in re.split(r"(?<=[.!?] )", line)
                ),
            )
        )
        if not line or sections[-1][-1][0] in "01":
            sections.append([])
    return hash_node(
        "document", (hash_node("section", section) for section in sections if section)
    )


def build_tree_pairs(spark, pairs):
    pairs_df = create_local_dataframe(
        spark, pairs, "doc_id long, old string, new string"
    )
    return with_clashing_columns(
        pairs_df.withColumns(
            {"old_tree": build_merkle_tree("old"), "new_tree": build_merkle_tree("new")}
        )
    )


def test_root_hashes_match_only_for_equal_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a\nb",
        "b\na",
        "a\nb\n",
        "a\n\nb",
        "ab",
        "a. b",
        "a. ",
        prose(1, 100_000),
        "x\n" * 30_000,
    ]
    roots_df = with_clashing_columns(documents(spark, texts)).select(
        "doc_id", build_merkle_tree("text")["hash"]
    )
    assert is_native(roots_df)
    assert_rows_equal(roots_df, enumerate(map(root_of, texts)))
    assert len(set(map(root_of, texts))) == len({text or "" for text in texts})


def test_similarity_measures_sentence_overlap(spark):
    pairs = [
        (None, ""),
        ("a. b", "a. b"),
        ("aaaa. bb", "aaaa. cc"),
        ("a\nb", "b\na"),
        ("a", "b"),
        ("", "\n"),
    ]
    scores_df = build_tree_pairs(spark, [(0, *pair) for pair in pairs]).select(
        tree_similarity(F.col("old_tree"), F.col("new_tree"))
    )
    assert [row[0] for row in scores_df.collect()] == pytest.approx(
        [1, 1, 6 / 11, 2 / 3, 0, 0]
    )


def test_locates_edits_at_sentence_level(spark):
    prefix, suffix = prose(1, 3000), prose(2, 3000)
    pairs = {
        1: (
            f"{prefix}\nKept. Old 😀 words. Kept too.\n{suffix}",
            f"{prefix}\nKept. New words. Kept too.\n{suffix}",
        ),
        2: (f"{prefix}\n{suffix}", f"Added on top\n{prefix}\n{suffix}"),
        3: ("same", "same"),
        4: ("moved\nabout", "about\nmoved"),
        5: ("twice", "twice\ntwice"),
        None: (None, "from nothing"),
    }
    edits_df = locate_edits(
        build_tree_pairs(spark, [(doc_id, *pair) for doc_id, pair in pairs.items()] * 2)
    )
    assert is_native(edits_df)
    actual = [
        (
            row.doc_id,
            row.side,
            (pairs[row.doc_id][row.side == "new"] or "")[
                row.start : row.start + row.n_chars
            ],
        )
        for row in edits_df.collect()
    ]
    expected = [
        (1, "old", "Old 😀 words. "),
        (1, "new", "New words. "),
        (2, "new", "Added on top"),
    ]
    assert_rows_equal(
        actual,
        [
            *expected,
            (5, "new", "twice"),
            (None, "old", ""),
            (None, "new", "from nothing"),
        ],
    )


def test_insertion_preserves_later_section_hashes(spark):
    trees_df = build_tree_pairs(
        spark, [(1, prose(1, 5000), "New line\n" + prose(1, 5000))]
    )
    old_hashes, new_hashes = trees_df.select(
        "old_tree.children.hash", "new_tree.children.hash"
    ).first()
    assert len(old_hashes) > 10 and len(set(old_hashes) - set(new_hashes)) <= 1


def test_empty_input_returns_no_edits(spark):
    assert locate_edits(build_tree_pairs(spark, [])).isEmpty()
