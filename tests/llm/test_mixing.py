"""Test apportionment against sequential seat allocation, and source mixtures against their target sizes."""

from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from rosterlake.llm import mixing, queries
from rosterlake.session import create_local_dataframe, using_settings
from tests.llm.corpus import (
    documents,
    is_native,
    read_sample_rows,
    with_clashing_columns,
    split_words,
)
from tests.support import as_if_large, assert_rows_equal, to_multiset

EDGE_CASE_SOURCE_SIZES = {"": 0, "Z long": 20_000, "hot": 7800, "é": 4, None: 1620}


def compute_expected_targets(sizes):
    """Return each source's target size, using cyclic weights 1, 2, 3 in order and a cap of 3x the source size."""
    targets, remaining = {}, {
        source: index % 3 + 1 for index, source in enumerate(sizes)
    }
    while remaining:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(remaining.values())
        capped = {
            source: 3 * sizes[source]
            for source, weight in remaining.items()
            if scale * weight > 3 * sizes[source]
        }
        targets |= capped or {
            source: scale * weight for source, weight in remaining.items()
        }
        remaining = {
            source: weight
            for source, weight in remaining.items()
            if source not in targets
        }
    return targets


def assert_near_targets(rows, sizes, tolerance):
    targets = compute_expected_targets(sizes)
    for source, size in sizes.items():
        source_rows = [row for row in rows if row.source == source]
        assert all(
            (row.source_size, row.target) == pytest.approx((size, targets[source]))
            for row in source_rows
        )
        assert sum(row.taken for row in source_rows) == pytest.approx(
            targets[source], abs=tolerance
        )
        repeats = [row.taken / row.size for row in source_rows if row.size] or [0]
        assert (
            max(repeats) <= min(3, int(min(repeats)) + 1)
            and sum(factor % 1 > 0 for factor in repeats) <= 1
        )


def test_quotas_match_sequential_highest_quotient_allocation(spark):
    votes = [53.0, 24.0, 24.0, 8.0, 3.25, 0.5, 0.25]
    seats, expected = Counter(), Counter()
    for seat in range(113):
        winner = max(
            range(len(votes)),
            key=lambda party: Fraction(votes[party]) / (2 * seats[party] + 1),
        )
        seats[winner] += 1
        expected[winner, seat // 10] += 1
    quotas = mixing.apportion(
        create_local_dataframe(spark, enumerate(votes), "party int, votes double"),
        "party",
        10,
    )
    assert_rows_equal(
        quotas.select("party", "shard", "quota"),
        [(*key, quota) for key, quota in expected.items()],
    )


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(n, "word " * (n % 40), "hot") for n in range(400)] + [
        (500 + n, "a\tb\nc " * 9, None) for n in range(60)
    ]
    rows += [(600, "w " * 20_000, "Z long"), (601, None, ""), (602, " ", "")]
    rows += [(None, "no id", "é"), (603, "twin", "é"), (603, "twin", "é")]
    return with_clashing_columns(documents(spark, rows))


@pytest.fixture(scope="module")
def mixture(docs):
    return mixing.mix_sources(
        docs, queries.cyclic_source_weights(), block_words=16, blocks_per_shard=100
    )


def test_edge_case_sources_reach_capped_targets(mixture):
    assert is_native(mixture.documents)
    assert_near_targets(mixture.documents.collect(), EDGE_CASE_SOURCE_SIZES, 16)


def test_shards_fill_quotas_with_fixed_size_blocks(mixture):
    blocks = (
        mixture.pieces.groupBy("shard", "source", "block")
        .agg(F.sum("n_words").alias("size"))
        .collect()
    )
    quotas = Counter((block.shard, block.source) for block in blocks)
    assert_rows_equal(mixture.quotas, [(*key, quota) for key, quota in quotas.items()])
    assert len({(block.source, block.block) for block in blocks}) == len(blocks)
    assert Counter(block.source for block in blocks if block.size != 16) == {
        "é": 1,
        None: 1,
    }
    *full_shards, _ = sorted(Counter(block.shard for block in blocks).items())
    hot_percent = (
        100
        * compute_expected_targets(EDGE_CASE_SOURCE_SIZES)["hot"]
        / sum(EDGE_CASE_SOURCE_SIZES.values())
    )
    assert all(
        size == 100 and abs(quotas[shard, "hot"] - hot_percent) < 2
        for shard, size in full_shards
    )


def test_sampling_depends_on_seed_but_not_partitioning(spark, docs, mixture):
    def mix_repartitioned(**options):
        result = mixing.mix_sources(
            docs.repartition(7),
            queries.cyclic_source_weights(),
            block_words=16,
            **options,
        )
        return to_multiset(result.documents)

    with as_if_large(), using_settings(spark, {"spark.sql.shuffle.partitions": "9"}):
        assert mix_repartitioned() == to_multiset(mixture.documents)
    assert mix_repartitioned(seed=1) != to_multiset(mixture.documents)


def test_materialize_repeats_or_drops_whole_documents(spark):
    rows = [
        (1, "a b", "up"),
        (2, "c d e f", "same"),
        (3, "g h i j", "out"),
        (4, None, "up"),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    mixture = mixing.mix_sources(
        docs, F.expr("CASE source WHEN 'up' THEN 0.6 WHEN 'same' THEN 0.4 END")
    )
    expected = documents(spark, [rows[0]] * 3 + [rows[1]])
    assert_rows_equal(
        mixing.materialize_mixture(docs, mixture), with_clashing_columns(expected)
    )


@pytest.mark.parametrize("texts", [[], [None, ""]], ids=["no_rows", "no_words"])
def test_empty_input_selects_no_words(spark, texts):
    mixture = mixing.mix_sources(documents(spark, texts), F.lit(1))
    assert_rows_equal(
        mixture.documents.select("size", "target", "taken"), [(0, 0.0, 0)] * len(texts)
    )


def test_sample_corpus_mixture_is_near_targets(spark, sample_dir):
    sizes = Counter()
    for row in sorted(read_sample_rows(sample_dir), key=lambda row: row["source"]):
        sizes[row["source"]] += len(split_words(row["text"]))
    assert_near_targets(
        queries.source_mixture(spark, sample_dir).collect(),
        sizes,
        sizes.total() / len(sizes) / 400,
    )
