"""Test the CRF against brute-force enumeration and check its held-out accuracy. The toxic words are made up."""

import random
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rosterlake.llm import crf, queries, toxicity
from rosterlake.session import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    read_sample_rows,
    with_clashing_columns,
    split_words,
)

TOXIC_WORDS = ["grumph", "snarl", "blort"]
EXAMPLE_SCHEMA = "text string, toxic_tokens array<int>"


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.floats(-8, 8), st.booleans()), min_size=1, max_size=8),
    st.floats(-5, 5),
)
def test_forward_backward_matches_brute_force_enumeration(tokens, coupling):
    scores, has_next = map(np.array, zip(*tokens))
    has_next[-1] = False
    taggings = np.array(list(product([0, 1], repeat=len(scores))))
    pairs = (taggings * np.roll(taggings, -1, axis=1)) @ has_next
    weights = np.exp(taggings @ scores + coupling * pairs)

    n_copies = 101
    posterior = crf.forward_backward(
        np.tile(scores, n_copies), coupling, np.tile(has_next, n_copies)
    )
    assert np.allclose(
        posterior.marginals, np.tile(weights @ taggings / weights.sum(), n_copies)
    )
    assert posterior.tagged_pairs == pytest.approx(
        n_copies * weights @ pairs / weights.sum()
    )
    assert posterior.log_partition == pytest.approx(n_copies * np.log(weights.sum()))


def test_minimize_converges_on_ill_conditioned_quadratic():
    scales = np.array([1.0, 50.0, 900.0])
    solution = crf.minimize(
        lambda x: (scales @ (x - 3) ** 2 + 1, 2 * scales * (x - 3)), np.zeros(3), 1e-12
    )
    assert solution == pytest.approx([3, 3, 3], abs=1e-3)


@pytest.fixture(scope="module")
def tagger(spark):
    """Fit a tagger on examples where 'fool' is toxic only after an insult, which a unigram model could not learn."""
    rng = random.Random(1)
    examples = [(None, [0]), ("", None), ("short", [None, -1, 7])]
    for _ in range(60):
        before = " ".join(generate_words(rng, 10))
        after = " ".join(generate_words(rng, 10))
        examples += [
            (f"{before} {rng.choice(TOXIC_WORDS)} fool {after}", [10, 11]),
            (f"{after} fool {before}", []),
        ]
    return toxicity.fit_tagger(
        with_clashing_columns(
            create_local_dataframe(spark, examples * 2, EXAMPLE_SCHEMA)
        )
    )


def test_toxic_spans_have_correct_character_offsets(spark, tagger):
    texts = ["😀 w1x  Grumph, fool\nw2x w3x SNARL!", "w1x the fool w2x"]
    toxic, clean = toxicity.tag_documents(documents(spark, texts), tagger).collect()
    assert [texts[0][span.start : span.end] for span in toxic.toxic_spans] == [
        "Grumph, fool",
        "SNARL!",
    ]
    assert toxic.toxicity > 0.9 and clean.toxicity < 0.3 and not clean.toxic_spans


def test_single_toxic_word_is_tagged_but_flags_only_short_documents(spark, tagger):
    filler = " w1x" * 1000
    texts = ["snarl w1x", f"snarl{filler}", f"snarl{filler} blort"]
    tagged = toxicity.tag_documents(documents(spark, texts), tagger).collect()
    assert [(row.toxicity > 0.3, len(row.toxic_spans)) for row in tagged] == [
        (True, 1),
        (False, 1),
        (True, 2),
    ]


def test_scores_edge_case_rows_and_preserves_columns(spark, tagger):
    long_text = " ".join(generate_words(random.Random(2), 300_000))
    docs = with_clashing_columns(
        documents(
            spark, [*EDGE_CASE_TEXTS, long_text, (None, f"{long_text} blort fool")]
        )
    )
    *clean, toxic = toxicity.tag_documents(docs, tagger).collect()
    assert all(
        0 <= row.toxicity < 0.3 and row.toxic_spans == [] and row.result == "theirs"
        for row in clean
    )
    assert [span.start for span in toxic.toxic_spans] == [len(long_text) + 1]
    assert toxicity.tag_documents(docs.limit(0), tagger).isEmpty()


def test_token_labels_are_derived_from_document_labels(spark):
    rng, texts = random.Random(3), []
    for doc_id in range(400):
        words = generate_words(rng, 40, vocabulary=300)
        if doc_id % 4 == 0:
            words[rng.randrange(40)] = rng.choice(TOXIC_WORDS)
        texts.append(" ".join(words))
    # Duplicates of a toxic document must not turn its rare words into toxicity cues.
    texts += [f"{texts[0]} harmless rarity"] * 50 + [None, "toxic without any cue"]
    labels = [
        (doc_id, int(doc_id % 4 == 0 or doc_id >= 400)) for doc_id in range(len(texts))
    ]
    labels = create_local_dataframe(
        spark,
        [*labels, (0, 0), (None, 1), (1, None), (9999, 1)],
        "doc_id long, toxic int",
    )
    examples = toxicity.label_tokens(
        with_clashing_columns(documents(spark, texts)), labels
    ).collect()
    assert len(examples) in (400, 401)
    for text, positions in examples:
        assert positions == [
            index for index, word in enumerate(split_words(text)) if word in TOXIC_WORDS
        ]


def test_empty_training_set_gives_zero_toxicity(spark):
    examples = toxicity.label_tokens(
        documents(spark, []),
        create_local_dataframe(spark, [], "doc_id long, toxic int"),
    )
    tagged = toxicity.tag_documents(
        documents(spark, ["grumph", None]), toxicity.fit_tagger(examples)
    )
    assert [row.toxicity for row in tagged.collect()] == pytest.approx([0, 0])


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_sample_rows(sample_dir, "labels")
    }
    scores = queries.toxicity_scores(spark, sample_dir).collect()
    assert len(scores) == len(read_sample_rows(sample_dir))
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in scores
    )
    clean, toxic = (
        [
            row.predicted
            for row in scores
            if row.held_out and labels.get(row.doc_id) == n
        ]
        for n in (0, 1)
    )
    assert np.mean(toxic) > 0.6 and np.mean(clean) < 0.03
