"""Test the deleted interpolation language model against a dictionary-based reference implementation."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rosterlake.llm import counting, language_model, queries
from rosterlake.llm.arrays import from_varints, to_varints
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    lower_ascii,
    generate_words,
    read_sample_rows,
    with_clashing_columns,
    split_words,
)

START, END = " start", " end"


def trigrams(text):
    tokens = [START, START, *split_words(lower_ascii(text)), END]
    return list(zip(tokens, tokens[1:], tokens[2:]))


def count(texts):
    ngrams = [
        trigram[-order:]
        for text in texts
        for trigram in trigrams(text)
        for order in (1, 2, 3)
    ]
    return Counter(ngrams), Counter(ngram[:-1] for ngram in ngrams)


class ReferenceTrigramModel:
    def __init__(self, training_texts):
        self.ngrams, self.contexts = count(training_texts)
        self.n_types = sum(len(ngram) == 1 for ngram in self.ngrams)

    def events(self, text, deleted=False):
        """Yield each token's interpolation bucket and probability estimates."""
        deleted_ngrams, deleted_contexts = count([text] if deleted else [])
        for trigram in trigrams(text):
            bucket = (0, 0)
            estimates = [1 / (self.n_types + 1)]
            for ngram in (trigram[2:], trigram[1:], trigram):
                if (
                    context_count := self.contexts[ngram[:-1]]
                    - deleted_contexts[ngram[:-1]]
                ):
                    bucket = len(ngram), context_count.bit_length() * (len(ngram) > 1)
                    estimates.append(
                        (self.ngrams[ngram] - deleted_ngrams[ngram]) / context_count
                    )
            yield bucket, estimates

    def base_columns(self, text):
        counts = [self.ngrams[trigram[2:]] for trigram in trigrams(text)]
        total = self.contexts[()]
        base_score = sum(
            math.log10((unigram_count + 1) / (total + self.n_types + 1))
            for unigram_count in counts
        )
        return len(counts), sum(map(bool, counts)), total, base_score


def generate_phrase_text(rng, n_phrases):
    """Generate fixed phrases separated by random words, so that context improves prediction."""
    phrases = (f"p{n} q{n % 3} r{n}" for n in rng.choices(range(12), k=n_phrases))
    return " ".join(f"{phrase} {generate_words(rng, 1)[0]}" for phrase in phrases)


@pytest.fixture(scope="module")
def scored(spark):
    rng = random.Random(1)
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(generate_phrase_text(rng, 25) for _ in range(80)),
                generate_phrase_text(rng, 5000),
            ]
        )
    ]
    rows += [rows[20], (None, "no id")]
    result = language_model.score_documents(
        with_clashing_columns(documents(spark, rows)), F.col("doc_id") % 7 != 0
    )
    training_texts = [text for doc_id, text in rows if doc_id and doc_id % 7]
    return dict(rows), training_texts, result.scores.collect(), result.weights


def test_scores_match_reference_mixture(scored):
    texts, training_texts, scores, weights = scored
    reference = ReferenceTrigramModel(training_texts)

    def interpolate(bucket, estimates):
        nearest_bucket = min(
            weights,
            key=lambda candidate: (
                candidate[0] != bucket[0],
                abs(candidate[1] - bucket[1]),
            ),
        )
        return np.dot(weights[nearest_bucket], estimates)

    assert len(scores) == len(texts) + 1
    for row in scores:
        expected_score = sum(
            math.log10(interpolate(*event))
            for event in reference.events(texts[row.doc_id])
        )
        assert row[2:] == pytest.approx(
            (*reference.base_columns(texts[row.doc_id]), expected_score), rel=1e-6
        )


def test_weights_match_per_token_expectation_maximisation(scored):
    _, training_texts, _, weights = scored
    reference = ReferenceTrigramModel(training_texts)
    estimates_by_bucket = defaultdict(list)
    for text in training_texts:
        for bucket, estimates in reference.events(text, deleted=True):
            estimates_by_bucket[bucket].append(estimates)
    assert set(weights) == set(estimates_by_bucket)
    for bucket, estimates in estimates_by_bucket.items():
        em_weights = language_model.fit_mixture(
            np.array(estimates), np.ones(len(estimates))
        )
        assert sum(weights[bucket]) == pytest.approx(1)
        assert (
            np.log(np.dot(estimates, weights[bucket])).mean()
            > np.log(np.dot(estimates, em_weights)).mean() - 0.01
        )


def test_relayed_and_direct_counting_give_same_scores(spark, monkeypatch):
    rng = random.Random(2)
    docs_df = documents(
        spark, [*EDGE_CASE_TEXTS, *(generate_phrase_text(rng, 25) for _ in range(40))]
    )

    def compute_scores():
        result = language_model.score_documents(
            docs_df, F.col("doc_id") % 7 != 0, order=2
        )
        return np.array(sorted(result.scores.collect()))

    direct_scores = compute_scores()
    monkeypatch.setattr(counting, "MAX_DIRECT_SHARDS", 1)
    assert compute_scores() == pytest.approx(direct_scores)


def test_context_improves_held_out_scores(scored):
    held_out = [row for row in scored[2] if not row.is_training and row.n_tokens > 50]
    assert held_out and all(row.score > 0.75 * row.base_score for row in held_out)


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 2**63 - 1) | st.integers(120, 130)),
    st.lists(st.integers(0, 2**15)),
)
def test_varint_round_trip_preserves_counts(first, second):
    encoded = to_varints(
        np.array(first + second, np.int64), np.cumsum([0, len(first), len(second)])
    )
    assert from_varints(encoded.take([1, 0])).tolist() == second + first


def test_fit_mixture_recovers_known_weights():
    estimates = np.array([[0.9, 0.1], [0.1, 0.9]])
    weights = language_model.fit_mixture(estimates, 10**6 * estimates @ [0.25, 0.75])
    assert weights == pytest.approx([0.25, 0.75], abs=1e-3)


@pytest.mark.parametrize(
    "texts", [[], ["never learned", None]], ids=["no_rows", "no_training_rows"]
)
def test_empty_training_set_gives_zero_scores(spark, texts):
    scores = language_model.score_documents(
        documents(spark, texts), F.lit(False), order=2
    ).scores.collect()
    assert [row[3:] for row in scores] == [(0, 0, 0, 0)] * len(texts)


def test_sample_corpus_base_scores_match_reference(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in read_sample_rows(sample_dir)}
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    reference = ReferenceTrigramModel(
        text for doc_id, text in texts.items() if doc_id not in held_out_ids
    )
    scores = queries.language_model_scores(spark, sample_dir).collect()
    assert (
        len(scores) == len(texts)
        and {row.doc_id for row in scores if row.held_out} == held_out_ids
    )
    assert all(
        row[2:6] == pytest.approx(reference.base_columns(texts[row.doc_id]))
        for row in scores
    )
    assert sum(row.score - row.base_score for row in scores if row.held_out) > 0
