"""A token-voting classifier built from counts and one join, with an independent model per `scope`.

Each token votes for the labels it co-occurs with, weighted by the cube of the fraction of its labelled examples that
have the label. One discriminative token therefore outweighs the common tokens that would dominate under naive Bayes.

Because the model contains only counts, an example's own labels can be subtracted during scoring. This yields
leave-one-out predictions in a single pass, whereas MLlib would need one fit per fold and scope.

Examples have the columns `scope`, `example` (unique within its scope), `tokens` and `labels`. Neither array contains
duplicates; `labels` is empty for unlabelled examples.
"""

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterlake.functions import tally
from rosterlake.operators.joins import lookup_join, union_all
from rosterlake.operators.sizing import task_count
from rosterlake.scratch import materialize

# Pickle the helper module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(tally)

# `with_label` counts examples with both the token and the label; `with_token` counts labelled examples with the token.
MODEL_SCHEMA = (
    "scope bigint, token string, label string, with_label bigint, with_token bigint"
)

# Votes are scaled by 1e9 and rounded up to integers so predictions do not depend on summation order.
_VOTE_WEIGHT_SQL = (
    "ceil(pow(1000 * (with_label - {own}) / (with_token - {labelled} + 1), 3))"
)

# Approximate number of tokens per block when scoring a scope's examples.
BLOCK_TOKENS = 1_000_000

# Sentinel token added to every labelled example to track overall label counts.
_ANY_TOKEN = ""


def train(examples: DataFrame) -> DataFrame:
    """Count token-label co-occurrences. Unlabelled examples are ignored."""
    return (
        examples.where("size(labels) > 0")
        .select(
            "scope",
            "labels",
            F.explode(F.array_append("tokens", _ANY_TOKEN)).alias("token"),
        )
        .groupBy("scope", "token", "labels")
        .count()
        .withColumn(
            "with_token", F.sum("count").over(Window.partitionBy("scope", "token"))
        )
        .withColumn("label", F.explode("labels"))
        .groupBy("scope", "token", "label", "with_token")
        .agg(F.sum("count").alias("with_label"))
    )


def predict(examples: DataFrame, model: DataFrame) -> DataFrame:
    """Return each example's `predicted` label and its vote share as `confidence`, excluding the example's own `labels`.

    If an example shares no tokens with other labelled examples, fall back to the scope's most frequent label and its
    relative frequency. Both columns are null if the scope has no other labelled example.
    """
    label_counts = (
        model.where(F.col("token") == _ANY_TOKEN)
        .groupBy("scope")
        .agg(F.expr("collect_list(struct(with_label, label)) AS counts"))
    )
    prior_counts = "transform(counts, n -> (n.with_label - int(array_contains(labels, n.label)) AS votes, n.label AS label))"
    prior_total = "aggregate(others, 0L, (total, other) -> total + other.votes)"
    return (
        lookup_join(
            materialize(_tally_votes(examples, model)),
            label_counts,
            ["scope"],
            hot_keys=True,
        )
        .withColumn(
            "others",
            F.expr(
                f"IF(winner IS NULL, filter({prior_counts}, other -> other.votes > 0), NULL)"
            ),
        )
        .selectExpr(
            "example",
            "scope",
            "labels",
            "coalesce(winner, array_max(others).label) AS predicted",
            f"coalesce(try_divide(votes, all_votes), try_divide(array_max(others).votes, {prior_total})) AS confidence",
        )
    )


def _tally_votes(examples: DataFrame, model: DataFrame) -> DataFrame:
    """Return each example's top label (`winner`), that label's `votes`, and the vote total (`all_votes`).

    Common tokens co-occur with nearly every label, so one row per (example, token, label) would cause a large join
    fan-out. Instead, each block of examples is co-partitioned with the model rows for its distinct tokens and
    aggregated locally.
    """
    num_partitions = task_count(examples)
    block_counts = examples.groupBy("scope").agg(
        F.expr(f"ceil(sum(greatest(size(tokens), 1)) / {BLOCK_TOKENS}) AS blocks")
    )
    blocks = lookup_join(examples, block_counts, ["scope"], hot_keys=True).selectExpr(
        "scope",
        "pmod(xxhash64(example), blocks) AS block",
        "example",
        "labels",
        "tokens",
    )
    block_tokens = blocks.repartition(num_partitions, "scope", "block").selectExpr(
        "scope", "block", "explode(tokens) AS token"
    )
    vote_kinds = zip(tally.VOTE_KINDS, [(0, 0), (1, 0), (1, 1)])
    votes = lookup_join(
        block_tokens.distinct(), model, ["scope", "token"], "inner"
    ).selectExpr(
        *tally.ORDER,
        "token",
        *(
            f"{_VOTE_WEIGHT_SQL.format(labelled=is_labelled, own=is_own_label)} AS {kind}"
            for kind, (is_labelled, is_own_label) in vote_kinds
        ),
        # Use empty arrays instead of nulls: Spark takes quadratic time to write consecutive null arrays to an Arrow batch.
        "CAST(array() AS array<string>) AS labels",
        "CAST(array() AS array<string>) AS tokens",
    )
    sorted_rows = (
        union_all([blocks, votes])
        .repartition(num_partitions, "scope", "block")
        .sortWithinPartitions(*tally.ORDER)
    )
    return sorted_rows.mapInArrow(tally.tally_blocks, tally.SCHEMA)
