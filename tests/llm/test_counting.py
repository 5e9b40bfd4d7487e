"""Test distributed hash counting against a single in-memory Counter."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from rosterlake.llm.counting import (
    HASHES_PER_SHARD,
    Layout,
    HashIndex,
    resolve_count_requests,
)


@pytest.mark.parametrize(
    "layout", [Layout(5, 1, 2), Layout(3, 4, 2)], ids=["direct", "through_relays"]
)
def test_each_block_receives_global_hash_counts(spark, layout):
    rng = np.random.default_rng(1)
    vocabulary = rng.integers(0, 2**64, 3000, np.uint64)
    blocks = [
        vocabulary[rng.zipf(1.3, size) % len(vocabulary)]
        for size in [1, 2, *[800] * 20]
    ]
    indexes = [HashIndex(block, layout.n_ranges) for block in blocks]
    # Even-numbered blocks only look up counts and do not contribute to them.
    requests = [
        index.questions(n, np.bincount(index.places) * (n % 2))
        for n, index in enumerate(indexes)
    ]
    expected_counts = Counter(np.concatenate(blocks[1::2]).tolist())

    responses = resolve_count_requests(
        spark.createDataFrame(pa.Table.from_batches(requests)), layout
    ).toArrow()
    assert pc.sum(responses["n_types"]).as_py() == len(expected_counts)
    for block_id, (block, index) in enumerate(zip(blocks, indexes)):
        totals = index.totals(responses.filter(pc.field("block") == block_id))
        assert totals.tolist() == [
            expected_counts[hash_value] for hash_value in block.tolist()
        ]


@pytest.mark.parametrize("n_hashes", [0, 10**6, 5 * 10**9, 10**10, 2 * 10**13])
def test_layout_bounds_shard_size_and_fan_out(n_hashes):
    layout = Layout.for_corpus(n_hashes, n_tasks=200)
    assert n_hashes <= HASHES_PER_SHARD * layout.n_ranges * layout.n_relays
    assert max(layout.n_ranges, layout.n_relays) < 10_000
