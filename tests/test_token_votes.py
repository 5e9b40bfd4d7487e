"""Test the token vote classifier against a brute-force reference and check its shuffle size. All data is synthetic."""

import math
import random
from collections import Counter
from contextlib import suppress
from pathlib import Path

import pytest

from rosterlake.operators import token_votes
from rosterlake.scratch import materialize
from rosterlake.session import create_local_dataframe, using_settings
from tests.support import assert_rows_equal

EXAMPLE_SCHEMA = (
    "scope bigint, example string, labels array<string>, tokens array<string>"
)
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def predict_brute_force(rows):
    for scope, example, _, tokens in rows:
        training_rows = [
            row[2:] for row in rows if row[0] == scope and row[1] != example and row[2]
        ]
        votes = Counter()
        for token in tokens or ():
            matching_labels = [
                labels
                for labels, training_tokens in training_rows
                if token in training_tokens
            ]
            for label, count in Counter(
                label for labels in matching_labels for label in labels
            ).items():
                votes[label] += math.ceil(
                    (1000 * count / (len(matching_labels) + 1)) ** 3
                )
        votes = votes or Counter(
            label for labels, _ in training_rows for label in labels
        )
        max_votes, predicted_label = max(
            ((count, label) for label, count in votes.items()), default=(None, None)
        )
        yield scope, example, predicted_label, max_votes and max_votes / votes.total()


def get_shuffle_file_sizes(spark):
    sizes = {}
    for local_dir in (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirs()
    ):
        for file in Path(local_dir.getPath()).glob("*/shuffle_*.data"):
            with suppress(FileNotFoundError):
                sizes[file] = file.stat().st_size
    return sizes


@pytest.mark.parametrize("block_tokens", [40, 1_000_000])
def test_predictions_are_independent_of_block_and_batch_size(
    spark, monkeypatch, block_tokens
):
    rng = random.Random(3)
    words = [f"w{n}" for n in range(60)]
    labels = ["North", "South", "Ést", "ミ", "west"]
    rows = [
        (
            n % 3,
            f"e{n}",
            rng.sample(labels, n % 7 % 3),
            rng.sample(words, rng.randrange(5)),
        )
        for n in range(240)
    ]
    rows += [
        (0, "no tokens", [], None),
        (3, "alone", ["North"], ["w1"]),
        (4, "no model", [], ["w1"]),
    ]
    rows += [
        (5, "a", ["A"], ["x"]),
        (5, "b", ["B"], ["x"]),
        (5, "tie", [], ["x"]),
        (6, "empty", [], []),
    ]
    examples_df = create_local_dataframe(spark, rows, EXAMPLE_SCHEMA)
    monkeypatch.setattr(token_votes, "BLOCK_TOKENS", block_tokens)
    with using_settings(
        spark,
        {**NO_BROADCAST_CONF, "spark.sql.execution.arrow.maxRecordsPerBatch": "7"},
    ):
        predictions_df = token_votes.predict(
            examples_df, materialize(token_votes.train(examples_df))
        )
        assert_rows_equal(
            predictions_df.select("scope", "example", "predicted", "confidence"),
            predict_brute_force(rows),
        )


def test_high_label_cardinality_does_not_inflate_shuffle_size(spark):
    rng = random.Random(4)
    words = [f"w{n}" for n in range(40)]
    rows = [
        (1, f"e{n}", [f"label {n % 50}"], rng.sample(words, 12)) for n in range(4000)
    ]
    examples_df = materialize(create_local_dataframe(spark, rows, EXAMPLE_SCHEMA))
    model_df = materialize(token_votes.train(examples_df))
    sizes_before = get_shuffle_file_sizes(spark)
    with using_settings(spark, NO_BROADCAST_CONF):
        predictions_df = token_votes.predict(examples_df, model_df)
        assert len(predictions_df.collect()) == len(rows)
    shuffle_bytes = sum(
        size
        for file, size in get_shuffle_file_sizes(spark).items()
        if file not in sizes_before
    )
    assert shuffle_bytes / sum(len(row[-1]) for row in rows) < 40
