"""Test line deduplication against a brute-force comparison of each line with all earlier lines."""

import random

import duckdb
import pytest

from rosterlake.llm import queries
from rosterlake.llm.line_dedup import dedup_lines
from rosterlake.session import using_settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    is_native,
    prose,
    read_sample_rows,
    with_clashing_columns,
    split_words,
)
from tests.support import assert_rows_equal


def is_within_edit_distance(left, right, max_edits):
    if abs(len(left) - len(right)) > max_edits:
        return False
    mismatch = next(
        (index for index, (a, b) in enumerate(zip(left, right)) if a != b), None
    )
    if mismatch is None:
        return True
    offsets = ((1, 1), (0, 1), (1, 0))
    return max_edits > 0 and any(
        is_within_edit_distance(
            left[mismatch + a :], right[mismatch + b :], max_edits - 1
        )
        for a, b in offsets
    )


def brute_force_dedup(texts, max_edits):
    seen_lines = set()
    for doc_id, text in enumerate(texts):
        retained_lines, n_lines = [], 0
        for line in (text or "").split("\n"):
            if not split_words(line) or not any(
                is_within_edit_distance(line, other, max_edits) for other in seen_lines
            ):
                retained_lines.append(line)
            if split_words(line):
                n_lines += 1
                seen_lines.add(line)
        yield doc_id, text and "\n".join(retained_lines), n_lines, n_lines - sum(
            bool(split_words(line)) for line in retained_lines
        )


def apply_random_edits(rng, line):
    for _ in range(rng.randrange(4)):
        position = rng.randint(0, len(line))
        line = (
            line[:position]
            + rng.choice(["", "a", "b", "😀"])
            + line[position + rng.randrange(2) :]
        )
    return line


def run_dedup(docs_df, max_edits=1):
    return dedup_lines(docs_df, max_edits).select(
        "doc_id", "text", "n_lines", "n_removed_lines"
    )


@pytest.mark.parametrize("edits", [0, 1, 2])
def test_matches_brute_force_dedup(spark, edits):
    rng = random.Random(edits)
    base_lines = [
        "".join(rng.choices("ab é", k=length))
        for length in (0, 1, 2, 3, 5, 8, 15, 16, 17, 31, 32, 33, 49)
    ]
    texts = [
        "\n".join(
            apply_random_edits(rng, rng.choice(base_lines))
            for _ in range(rng.randint(1, 8))
        )
        for _ in range(120)
    ]
    texts += EDGE_CASE_TEXTS
    with using_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduped_df = run_dedup(documents(spark, texts), edits)
        assert is_native(deduped_df)
        assert_rows_equal(deduped_df, brute_force_dedup(texts, edits))


def test_deduplicates_edge_cases(spark):
    long_line = prose(1, 20_000).replace("\n", " ")
    cases = [
        ((1, "Page 1\n\nPage 2\nab"), (1, "Page 1\n\nab", 3, 1)),
        # A transposition costs two edits, even though both lines share a deletion variant.
        ((2, "ba"), (2, "ba", 1, 0)),
        # An earlier line still counts as a match even if it was itself removed.
        ((3, "Page 22"), (3, "", 1, 1)),
        ((4, "twin\ntwin"), (4, "twin", 2, 1)),
        ((4, "twin\ntwin"), (4, "twin", 2, 1)),
        ((4, "same id"), (4, "same id", 1, 0)),
        ((None, "twins\nno id at all"), (None, "no id at all", 2, 1)),
        ((5, long_line), (5, long_line, 1, 0)),
        ((6, long_line[:-500] + long_line[-499:]), (6, "", 1, 1)),
        ((7, long_line + "xx"), (7, long_line + "xx", 1, 0)),
    ]
    docs_df = with_clashing_columns(
        documents(spark, [input_row for input_row, _ in cases])
    )
    deduped_df = dedup_lines(docs_df)
    assert deduped_df.columns == [*docs_df.columns, "n_removed_lines"]
    actual_df = deduped_df.select(
        "doc_id", "text", "n_lines", "n_removed_lines", "line_numbers"
    )
    assert_rows_equal(actual_df, [(*expected, "theirs") for _, expected in cases])


def test_keeps_first_of_many_lines_sharing_a_variant(spark):
    texts = [
        f"Posted by {chr(0x4E00 + i)} today\nAll rights reserved" for i in range(3000)
    ]
    assert_rows_equal(
        run_dedup(documents(spark, texts)).where("text != ''"), [(0, texts[0], 2, 0)]
    )


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(documents(spark, [])).isEmpty()


def test_removes_near_duplicate_lines_from_sample_corpus(spark, sample_dir):
    cleaned = queries.deduplicated_lines(spark, sample_dir).toArrow()
    lines = [
        line
        for text in cleaned["text"].to_pylist()
        for line in text.split("\n")
        if line
    ]
    input_lines = {
        line for row in read_sample_rows(sample_dir) for line in row["text"].split("\n")
    }
    assert len(lines) == len(set(lines)) and set(lines) <= input_lines
    assert all(
        any(is_within_edit_distance(line, other, 1) for other in input_lines - {line})
        for line in input_lines - set(lines)
    )
    candidate_pairs_sql = """
        WITH lines AS (FROM (SELECT unnest(string_split(text, chr(10))) AS line FROM cleaned) WHERE line != '')
        SELECT a.line, b.line FROM lines a JOIN lines b ON a.line[:6] = b.line[:6] AND a.line < b.line
        UNION SELECT a.line, b.line FROM lines a JOIN lines b ON a.line[-6:] = b.line[-6:] AND a.line < b.line"""
    assert not any(
        is_within_edit_distance(*pair, 1)
        for pair in duckdb.sql(candidate_pairs_sql).fetchall()
    )
