"""Distributed lookup of corpus-wide counts for each block's 64-bit hashes, without collecting them in one place.

A block sends each distinct hash and its local count to the shard that aggregates that hash, and receives the totals
in the same order. Each block's request to a shard is shuffled as a single packed row.

As the shard count grows, these rows would shrink to a single hash, and the shard of a common word would receive a
request from every block. Large corpora therefore route requests through relays. A relay pre-aggregates one hash range
for a subset of the blocks, then sends requests as a block would. The fan-in and fan-out of each block, relay and shard
then grow only with the square root of the corpus size.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from rosterlake.llm.arrays import (
    from_byte_buffer,
    factorize,
    to_byte_buffer,
    from_varints,
    to_varints,
)
from rosterlake.llm.frames import store

HASHES_PER_SHARD = 1_000_000

# Up to this many shards, each request row still holds about a hundred hashes.
MAX_DIRECT_SHARDS = 8192

COUNT_REQUEST_SCHEMA = "shard long, block long, hashes binary, counts binary"
_COUNT_RESPONSE_SCHEMA = "shard long, block long, counts binary, n_types long"


class Layout(NamedTuple):
    """Partitioning of hashes into `n_ranges` ranges, each with one shard, or `n_relays` relays and as many shards."""

    n_ranges: int
    n_relays: int
    n_tasks: int

    @classmethod
    def for_corpus(cls, n_hashes: int, n_tasks: int) -> "Layout":
        n_shards = max(4 * n_tasks, math.ceil(n_hashes / HASHES_PER_SHARD))
        n_relays = math.isqrt(n_shards) if n_shards > MAX_DIRECT_SHARDS else 1
        return cls(math.ceil(n_shards / n_relays), n_relays, n_tasks)

    def grouped(self, rows: DataFrame, key: str) -> GroupedData:
        """Group by `key` with a fixed partition count, since AQE would give these densely packed rows too few tasks."""
        return rows.repartition(self.n_tasks, key).groupBy(key)


class HashIndex:
    """Distinct `hashes` sorted by their `ranges`, with `places` mapping each occurrence to its index in `hashes`.

    A hash's range is derived from the 32 bits starting at `lowest_bit`.
    """

    def __init__(
        self, occurrences: np.ndarray, n_ranges: int, lowest_bit: int = 32
    ) -> None:
        hashes, indices = factorize(occurrences)
        ranges = (
            (hashes >> np.uint64(lowest_bit)).astype(np.uint32) % n_ranges
        ).astype(np.min_scalar_type(n_ranges))
        order = np.argsort(ranges, kind="stable")
        inverse_order = np.empty(len(hashes), np.int32)
        inverse_order[order] = np.arange(len(hashes))
        self.hashes = hashes[order]
        self.ranges = ranges[order]
        self.places = inverse_order[indices]

    def questions(
        self, block: int, counts: np.ndarray, first_shard: int = 0
    ) -> pa.RecordBatch:
        """Build `COUNT_REQUEST_SCHEMA` rows that contribute `counts`, one per distinct hash, and request the totals."""
        range_starts = np.flatnonzero(np.diff(self.ranges, prepend=-1))
        offsets = np.append(range_starts, len(self.hashes))
        return pa.record_batch(
            {
                "shard": first_shard + self.ranges[range_starts].astype(np.int64),
                "block": np.full(len(range_starts), block),
                "hashes": from_byte_buffer(self.hashes, offsets),
                "counts": to_varints(counts, offsets),
            }
        )

    def totals(self, answers: pa.Table) -> np.ndarray:
        """Return the corpus-wide count for each occurrence, given the responses to all requests from `questions`."""
        return from_varints(answers.sort_by("shard")["counts"].combine_chunks())[
            self.places
        ]


def resolve_count_requests(requests: DataFrame, layout: Layout) -> DataFrame:
    """Return the total `counts` for each request's hashes.

    The `n_types` column sums to the number of distinct hashes with a positive total.
    """
    return (
        _aggregate_by_shard(requests, layout)
        if layout.n_relays == 1
        else _aggregate_via_relays(requests, layout)
    )


class _RequestBatch:
    """The requests received by a task, sorted by block so that their order is deterministic."""

    def __init__(self, requests: pa.Table) -> None:
        self.questions = requests.sort_by("block")
        data, offsets = to_byte_buffer(self.questions["hashes"].combine_chunks())
        self.hashes = data.view(np.uint64)
        self.runs = offsets // 8

    def sums(self, indices: np.ndarray) -> np.ndarray:
        return np.bincount(
            indices, from_varints(self.questions["counts"].combine_chunks())
        ).astype(np.int64)

    def answers(self, totals: np.ndarray, n_types: int) -> pa.Table:
        columns = {
            "counts": to_varints(totals, self.runs),
            "n_types": np.pad([n_types], (0, len(self.questions) - 1)),
        }
        return pa.table(
            {"shard": self.questions["shard"], "block": self.questions["block"]}
            | columns
        )


def _aggregate_by_shard(requests: DataFrame, layout: Layout) -> DataFrame:
    def sum_counts(shard_requests: pa.Table) -> pa.Table:
        batch = _RequestBatch(shard_requests)
        _, indices = factorize(batch.hashes)
        totals = batch.sums(indices)
        return batch.answers(totals[indices], np.count_nonzero(totals))

    return layout.grouped(requests, "shard").applyInArrow(
        sum_counts, _COUNT_RESPONSE_SCHEMA
    )


def _aggregate_via_relays(requests: DataFrame, layout: Layout) -> DataFrame:
    """Aggregate counts in two stages via relays. `requests` is computed twice, which is cheaper than storing it."""
    n_relays = layout.n_relays

    def index_requests(relay_requests: pa.Table) -> tuple[_RequestBatch, HashIndex]:
        batch = _RequestBatch(relay_requests)
        return batch, HashIndex(batch.hashes, n_relays, lowest_bit=0)

    def forward_requests(relay_requests: pa.Table) -> pa.Table:
        batch, hash_index = index_requests(relay_requests)
        relay_id = relay_requests["relay"][0].as_py()
        first_shard = relay_requests["shard"][0].as_py() * n_relays
        return pa.table(
            hash_index.questions(relay_id, batch.sums(hash_index.places), first_shard)
        )

    def route_responses(relay_requests: pa.Table, answers: pa.Table) -> pa.Table:
        batch, hash_index = index_requests(relay_requests)
        return batch.answers(
            hash_index.totals(answers), answers["n_types"].to_numpy().sum()
        )

    relay_id = F.col("shard") * n_relays + F.pmod(F.xxhash64("block"), F.lit(n_relays))
    requests_by_relay = layout.grouped(requests.withColumn("relay", relay_id), "relay")
    responses = store(
        _aggregate_by_shard(
            requests_by_relay.applyInArrow(forward_requests, COUNT_REQUEST_SCHEMA),
            layout,
        )
    )
    return requests_by_relay.cogroup(layout.grouped(responses, "block")).applyInArrow(
        route_responses, _COUNT_RESPONSE_SCHEMA
    )
