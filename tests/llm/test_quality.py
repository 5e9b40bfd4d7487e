"""Test text measures against a Python reference, and the ordering and short-circuiting of the rule cascade."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st

from rosterlake.llm import quality, queries, text_measures
from rosterlake.llm.quality import Rule
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    read_sample_rows,
    with_clashing_columns,
    split_words,
)
from tests.support import assert_rows_equal

CLEAN_TEXT = prose(1, 120)
LOW_QUALITY_TEXTS = {
    "repeated_phrases": " ".join([prose(2, 10).replace("\n", " ")] * 4),
    "stutter": " ".join(word for word in split_words(CLEAN_TEXT) for _ in range(3)),
    "repeated_lines": "\n".join(f"line{n * n % 101 % 12}" for n in range(50)),
    "too_short": "far too few words",
    "odd_word_length": " ".join(word * 9 for word in split_words(CLEAN_TEXT)),
    "many_symbols": " | ".join(split_words(CLEAN_TEXT)),
    "mostly_capitals": CLEAN_TEXT.upper(),
}


def measured(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    symbols = re.findall("[#*$%&|<>]", text or "")
    return (
        len(words),
        sum(map(len, words)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated),
    )


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.lists(st.sampled_from(["a ", "a ", "a a a ", "é", "\n", "\t", "|"])).map(
            "".join
        ),
        min_size=1,
    )
)
def test_measures_match_python_reference(texts):
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    columns = [
        getattr(text_measures, name)(pa.array(["before", *texts])[1:]) for name in names
    ]
    assert list(zip(*columns)) == list(map(measured, texts))


def test_each_rule_rejects_matching_text_regardless_of_order():
    texts = pa.array([CLEAN_TEXT, *LOW_QUALITY_TEXTS.values()])
    for rules in (quality.RULES, quality.RULES[::-1]):
        assert quality.run_cascade(rules, texts).to_pylist() == [
            None,
            *LOW_QUALITY_TEXTS,
        ]


def test_cascade_skips_texts_rejected_by_earlier_rules():
    rule_inputs = []

    def make_rule(letter):
        def rejects(texts):
            rule_inputs.append("".join(texts.to_pylist()))
            return np.array(texts.to_pylist()) == letter

        return Rule(letter, rejects)

    assert quality.run_cascade(
        list(map(make_rule, "bac")), pa.array("aba")
    ).to_pylist() == list("aba")
    assert rule_inputs == ["aba", "aa"]


def test_rules_are_ranked_on_rows_that_pass_earlier_rules():
    rules = [Rule(name, None) for name in ("slow", "cheap", "twin", "idle")]
    rejected = np.array([[1, 1, 1, 0], [1, 1, 1, 0], [1, 0, 0, 0], [0, 0, 0, 0]], bool)
    steps = quality.order_rules(rules, rejected, np.array([10, 1, 2, 0.5]))
    assert [step.rule.name for step in steps] == ["cheap", "slow", "idle", "twin"]
    assert [step.rejected_share for step in steps] == [0.5, 0.5, 0, 0]


def test_plan_cascade_measures_cost_and_selectivity(spark):
    def ends_with(digits, iterations=0):
        def rejects(texts):
            sum(range(iterations))
            return pc.match_substring_regex(texts, f"[{digits}]$").to_numpy(
                zero_copy_only=False
            )

        return rejects

    rules = [
        Rule("idle", ends_with("x")),
        Rule("slow", ends_with("0-5", 10**7)),
        Rule("quick", ends_with("7-9")),
    ]
    steps = quality.plan_cascade(
        documents(spark, list(map(str, range(3000)))), rules, sample_rows=400
    )
    assert [step.rule.name for step in steps] == ["quick", "slow", "idle"]
    assert 0.2 < steps[0].rejected_share < 0.4


def test_filters_edge_case_rows_and_preserves_columns(spark):
    valid_rows = [
        (100, CLEAN_TEXT),
        (100, CLEAN_TEXT),
        (None, CLEAN_TEXT),
        (101, prose(3, 200_000)),
    ]
    repeated_suffix_text = prose(4, 20_000) + " again" * 20_000
    docs = with_clashing_columns(
        documents(
            spark,
            [
                *EDGE_CASE_TEXTS,
                *LOW_QUALITY_TEXTS.values(),
                repeated_suffix_text,
                *valid_rows,
            ],
        )
    )
    assert_rows_equal(
        quality.filter_documents(docs),
        with_clashing_columns(documents(spark, valid_rows)),
    )
    assert quality.filter_documents(docs.limit(0)).isEmpty()
    measures = (
        documents(spark, EDGE_CASE_TEXTS)
        .select(quality.measures().alias("measures"))
        .select("measures.*")
    )
    assert_rows_equal(measures, map(measured, EDGE_CASE_TEXTS))


def test_rejects_only_low_quality_documents_in_sample_corpus(spark, sample_dir):
    verdicts = queries.quality_verdicts(spark, sample_dir).collect()
    expected = [
        (row["doc_id"], *measured(row["text"])) for row in read_sample_rows(sample_dir)
    ]
    assert_rows_equal([row[:6] for row in verdicts], expected)
    labels = {
        row["doc_id"]: row["quality"] for row in read_sample_rows(sample_dir, "labels")
    }
    for row in verdicts:
        assert row.base_failed == (
            row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words
        )
        assert row.kept == (not row.base_failed and labels.get(row.doc_id, row.kept))
