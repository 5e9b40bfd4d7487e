"""An n-gram language model with deleted interpolation (Jelinek and Mercer, 1980), trained on the corpus it scores.

A token's probability interpolates the uniform distribution and the relative frequency estimates of each n-gram order.
Interpolation weights are bucketed by the longest observed context and the log2 of its count. They are fitted by
expectation-maximisation over all training tokens, holding each token's own document out of the counts.

The counts stay distributed. Each block of documents looks up corpus-wide counts by the 64-bit hashes of its distinct
n-grams (see `counting`), so a frequent n-gram costs only one entry per block.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlake.llm.arrays import (
    factorize,
    hash_strings,
    hash_ngrams,
    counts_to_offsets,
    counts_to_parent_indices,
    split_words,
    iter_text_blocks,
)
from rosterlake.llm.counting import (
    COUNT_REQUEST_SCHEMA,
    Layout,
    HashIndex,
    resolve_count_requests,
)
from rosterlake.llm.frames import store, sanitize_text
from rosterlake.operators.joins import union_all
from rosterlake.operators.sizing import repartition_if_small, task_count

# Up to this order, the key of a held-out count cell fits in 64 bits.
MAX_ORDER = 8

_END_TOKEN_HASH = np.uint64(0xE17D0F7E47E17D0F)
_COUNT_CLASSES = 64
_BLOCK_SCHEMA = (
    "doc_ids array<long>, is_training array<boolean>, lengths array<long>, vocabulary binary, tokens binary,"
    " n_tokens long, train_tokens long, train_texts long"
)
_SCORE_SCHEMA = "doc_id long, is_training boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


class ScoredCorpus(NamedTuple):
    """Document `scores` and interpolation `weights` (uniform, unigram, bigram ...) by context length and count class."""

    scores: DataFrame
    weights: dict[tuple[int, int], list[float]]


@dataclass(frozen=True)
class _CorpusStats:
    order: int
    layout: Layout
    train_tokens: int
    train_texts: int
    n_types: int


def score_documents(
    docs: DataFrame, is_training: Column, order: int = 3
) -> ScoredCorpus:
    """Train on the rows where `is_training` is true, and score every `text`.

    Tokens are the ASCII-lowercased words plus one end token. The result has `doc_id`, `is_training`, `n_tokens`,
    `n_known` (tokens seen in training), `train_tokens` (corpus total), `score` (the model's log10 probability of the
    text) and `base_score` (the same under a unigram model with add-one smoothing).

    A null or empty text consists of the end token only, and long texts are not truncated. Each row is counted and scored
    separately, including duplicates and rows with a null id. A null `is_training` is treated as false; with no training
    rows, every score is 0. Other columns are ignored, and empty input yields empty output.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"order must be between 1 and {MAX_ORDER}.")
    texts = docs.select(
        F.col("doc_id").cast("long"),
        is_training.eqNullSafe(True).alias("is_training"),
        sanitize_text().alias("text"),
    )
    blocks_with_ids = (
        repartition_if_small(texts)
        .mapInArrow(_to_blocks, _BLOCK_SCHEMA)
        .withColumn("block", F.monotonically_increasing_id())
    )
    blocks = store(blocks_with_ids)
    n_tokens, train_tokens, train_texts = _sum_columns(
        blocks, "n_tokens", "train_tokens", "train_texts"
    )
    layout = Layout.for_corpus(n_tokens, task_count(texts))

    # Materialize one order at a time so that only one large shuffle is on disk at once.
    ngram_counts = [
        store(_count_ngrams(blocks, width, layout)) for width in range(1, order + 1)
    ]
    stats = _CorpusStats(
        order,
        layout,
        train_tokens,
        train_texts,
        *_sum_columns(ngram_counts[0], "n_types"),
    )

    def map_blocks(func: Callable[["_Block"], dict], schema: str) -> DataFrame:
        def process_block(block: pa.Table, totals: pa.Table) -> pa.Table:
            return pa.table(
                func(_Block(block.to_pylist()[0]).with_totals(totals, stats))
            )

        left, right = (
            layout.grouped(df, "block") for df in (blocks, union_all(ngram_counts))
        )
        return left.cogroup(right).applyInArrow(process_block, schema)

    cell_schema = "bucket long, cell long, n long, " + ", ".join(
        f"{name} double" for name in _estimate_column_names(order)
    )
    learned_weights = _learn_weights(
        map_blocks(lambda block: _count_held_out_cells(block, stats), cell_schema),
        order,
    )
    weights = _fill_missing_bucket_weights(learned_weights, order)
    return ScoredCorpus(
        map_blocks(lambda block: _score_block(block, stats, weights), _SCORE_SCHEMA),
        learned_weights,
    )


def fit_mixture(
    estimates: np.ndarray, counts: np.ndarray, tolerance: float = 1e-6
) -> np.ndarray:
    """Fit maximum-likelihood mixture weights for the columns of `estimates` by expectation-maximisation.

    Row `i` holds each model's probability for an event observed `counts[i]` times. Each model gets a pseudocount of one
    so that no weight is zero.
    """
    weights = np.full(estimates.shape[1], 1 / estimates.shape[1])
    while True:
        expected_counts = weights * ((counts / (estimates @ weights)) @ estimates) + 1
        prev_weights = weights
        weights = expected_counts / expected_counts.sum()
        if np.abs(weights - prev_weights).max() < tolerance:
            return weights


class _Block:
    """An in-memory block of tokenized documents. Arrays have one value per token unless indicated otherwise."""

    def __init__(self, row: dict) -> None:
        self.row = row
        self.lengths = np.array(row["lengths"])
        self.starts = counts_to_offsets(self.lengths)[:-1]
        self.is_training = np.repeat(row["is_training"], self.lengths)
        self.hashes = np.frombuffer(row["vocabulary"], np.uint64)[
            _unpack_byte_planes(row["tokens"])
        ]
        self.ngrams: list[np.ndarray] = []
        self.counts: list[np.ndarray] = []

    def tally(self, width: int, layout: Layout) -> HashIndex:
        """Build a hash index of the n-grams of length `width` ending at each token."""
        return HashIndex(hash_ngrams(self.hashes, self.lengths, width), layout.n_ranges)

    def with_totals(self, totals: pa.Table, stats: _CorpusStats) -> "_Block":
        """For each order, record the n-gram ending at each token and its count in the training set."""
        for width in range(1, stats.order + 1):
            index = self.tally(width, stats.layout)
            self.ngrams.append(index.places)
            self.counts.append(index.totals(totals.filter(pc.field("width") == width)))
        return self

    def estimates(
        self, stats: _CorpusStats, without_own_text: bool
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return each token's bucket and its probability under the uniform distribution and each n-gram order."""
        counts, n_texts = self.counts, stats.train_texts
        context_counts = np.full(len(self.hashes), stats.train_tokens)
        if without_own_text:
            counts = [
                total - self._counts_in_own_text(ngrams)
                for total, ngrams in zip(counts, self.ngrams)
            ]
            context_counts = context_counts - np.repeat(self.lengths, self.lengths)
            n_texts = n_texts - 1

        buckets = np.zeros(len(context_counts), np.int64)
        estimates = [np.full(len(context_counts), 1 / (stats.n_types + 1))]
        for width, count in enumerate(counts, 1):
            buckets = np.where(
                context_counts > 0,
                width * _COUNT_CLASSES + _bit_length(context_counts) * (width > 1),
                buckets,
            )
            estimates.append(count / np.maximum(context_counts, 1))
            # Every token except the end token has a successor, so a context's count equals its count as an n-gram.
            context_counts = np.roll(count, 1)
            context_counts[self.starts] = n_texts
        return buckets, estimates

    def _counts_in_own_text(self, ngrams: np.ndarray) -> np.ndarray:
        counts = np.ones(len(ngrams), np.int64)
        repeated_indices = np.flatnonzero(np.bincount(ngrams)[ngrams] > 1)
        _, codes = factorize(
            counts_to_parent_indices(self.lengths)[repeated_indices] << 32
            | ngrams[repeated_indices]
        )
        counts[repeated_indices] = np.bincount(codes)[codes]
        return counts


def _to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in (
        batch[block] for batch in batches for block in iter_text_blocks(batch["text"])
    ):
        words = split_words(pc.ascii_lower(rows["text"]))
        lengths = words.counts + 1
        is_training = rows["is_training"].to_numpy(zero_copy_only=False)
        yield pa.record_batch(
            {
                "doc_ids": pa.ListArray.from_arrays([0, len(rows)], rows["doc_id"]),
                "is_training": [is_training],
                "lengths": [lengths],
                "vocabulary": [
                    np.append(hash_strings(words.vocabulary), _END_TOKEN_HASH).tobytes()
                ],
                "tokens": [
                    _pack_byte_planes(
                        np.insert(words.ids, words.offsets[1:], len(words.vocabulary))
                    )
                ],
                "n_tokens": [lengths.sum()],
                "train_tokens": [lengths[is_training].sum()],
                "train_texts": [is_training.sum()],
            }
        )


def _count_ngrams(blocks: DataFrame, width: int, layout: Layout) -> DataFrame:
    """Return the training-set counts of each block's n-grams of length `width`."""

    def build_count_requests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in (
            _Block(batch.slice(i, 1).to_pylist()[0])
            for batch in batches
            for i in range(len(batch))
        ):
            index = block.tally(width, layout)
            counts = np.bincount(
                index.places[block.is_training], minlength=len(index.hashes)
            )
            yield index.questions(block.row["block"], counts)

    return resolve_count_requests(
        blocks.mapInArrow(build_count_requests, COUNT_REQUEST_SCHEMA), layout
    ).withColumn("width", F.lit(width))


def _count_held_out_cells(block: _Block, stats: _CorpusStats) -> dict:
    """Aggregate held-out counts by binning training tokens into cells whose estimates agree within a factor of two."""
    buckets, estimates = block.estimates(stats, without_own_text=True)
    buckets, estimates = buckets[block.is_training], [
        estimate[block.is_training] for estimate in estimates
    ]
    keys = buckets
    for estimate in estimates[1:]:
        keys = keys * (_COUNT_CLASSES + 3) + np.where(
            estimate > 0, 2 - np.frexp(estimate)[1], 0
        )
    cells, codes = factorize(keys)
    cell_buckets = np.empty(len(cells), np.int64)
    cell_buckets[codes] = buckets
    estimate_cols = _estimate_column_names(stats.order)
    sums = {
        name: np.bincount(codes, estimate).astype(float)
        for name, estimate in zip(estimate_cols, estimates)
    }
    return {"bucket": cell_buckets, "cell": cells, "n": np.bincount(codes)} | sums


def _learn_weights(cells: DataFrame, order: int) -> dict[tuple[int, int], list[float]]:
    """Fit each bucket's weights in a single task. The number of cells per bucket is bounded for any corpus size."""
    estimate_cols = _estimate_column_names(order)

    def fit_bucket(bucket: pa.Table) -> pa.Table:
        bucket_id = bucket["bucket"][0].as_py()
        counts = bucket["n"].to_numpy()
        active_cols = estimate_cols[: bucket_id // _COUNT_CLASSES + 1]
        means = np.column_stack(
            [bucket[name].to_numpy() / counts for name in active_cols]
        )
        # Casting to float32 masks differences due to summation order, which keeps reruns reproducible.
        return pa.table(
            {
                "bucket": [bucket_id],
                "weights": [fit_mixture(means, counts).astype(np.float32)],
            }
        )

    cell_totals = cells.groupBy("bucket", "cell").agg(
        *(F.sum(name).alias(name) for name in ("n", *estimate_cols))
    )
    fitted = store(
        cell_totals.groupBy("bucket").applyInArrow(
            fit_bucket, "bucket long, weights array<float>"
        )
    )
    return {
        divmod(bucket_id, _COUNT_CLASSES): weights
        for bucket_id, weights in sorted(fitted.collect())
    }


def _fill_missing_bucket_weights(
    learned_weights: dict[tuple[int, int], list[float]], order: int
) -> np.ndarray:
    """Fill buckets with no held-out tokens from the nearest bucket of the same context length, else uniformly."""
    weights = np.zeros((order + 1, _COUNT_CLASSES, order + 1))
    for width in range(order + 1):
        known_classes = [
            count_class
            for known_width, count_class in learned_weights
            if known_width == width
        ]
        for count_class in range(_COUNT_CLASSES):
            _, nearest = min(
                ((abs(other - count_class), other) for other in known_classes),
                default=(0, None),
            )
            weights[width, count_class, : width + 1] = learned_weights.get(
                (width, nearest), 1
            )
    return (weights / weights.sum(axis=2, keepdims=True)).reshape(-1, order + 1)


def _score_block(block: _Block, stats: _CorpusStats, weights: np.ndarray) -> dict:
    buckets, estimates = block.estimates(stats, without_own_text=False)
    interpolated_probs = sum(
        weights[buckets, model] * estimate for model, estimate in enumerate(estimates)
    )
    unigram_probs = (block.counts[0] + 1) / (stats.train_tokens + stats.n_types + 1)
    return {
        "doc_id": pa.array(block.row["doc_ids"], pa.int64()),
        "is_training": block.row["is_training"],
        "n_tokens": block.lengths,
        "n_known": np.add.reduceat(block.counts[0] > 0, block.starts, dtype=np.int64),
        "train_tokens": np.full(len(block.lengths), stats.train_tokens),
        "base_score": np.add.reduceat(np.log10(unigram_probs), block.starts),
        "score": np.add.reduceat(np.log10(interpolated_probs), block.starts),
    }


def _estimate_column_names(order: int) -> list[str]:
    return [f"estimate_{width}" for width in range(order + 1)]


def _sum_columns(df: DataFrame, *columns: str) -> list[int]:
    return [total or 0 for total in df.agg(*map(F.sum, columns)).first()]


def _bit_length(counts: np.ndarray) -> np.ndarray:
    return np.frexp(counts)[1]


def _pack_byte_planes(token_ids: np.ndarray) -> bytes:
    """Encode token ids as an item-size byte plus zstd-compressed byte planes (all first bytes, all second bytes ...)."""
    downcast = token_ids.astype(np.min_scalar_type(token_ids.max()))
    planes = downcast.view(np.uint8).reshape(len(downcast), -1).T
    return bytes([downcast.itemsize]) + zstandard.compress(planes.tobytes(), 1)


def _unpack_byte_planes(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data[1:]), np.uint8).reshape(
        data[0], -1
    )
    return planes.T.copy().view(f"u{data[0]}").ravel().astype(np.int64)
