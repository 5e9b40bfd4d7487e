"""SetSketch (Ertl, "SetSketch: Filling the Gap between MinHash and HyperLogLog", 2021).

Each register hashes every element of a set to an exponentially distributed value and stores the minimum, quantized on
a geometric scale. As in MinHash, similar sets have mostly equal registers; as in HyperLogLog, registers are compact
and are merged by taking the maximum.
"""

import math

import numpy as np

from rosterlake.llm.arrays import split_by_size, hash_pairs

NUM_REGISTERS = 192

# Base of the geometric scale, rate of the exponential distribution, and maximum value of a 16-bit register.
BASE = 1.001
RATE = 20.0
MAX_REGISTER_VALUE = 65535

# Allowed probability of missing a pair at the threshold. Applies separately to LSH banding and to the estimate.
FALSE_NEGATIVE_RATE = 1e-6

_MULTIPLIERS = (
    hash_pairs(np.arange(1, NUM_REGISTERS + 1, dtype=np.uint64), np.uint64(0)) >> 32 | 1
).astype(np.uint32)
_CACHED_ELEMENTS = 1 << 15
_SIMILARITY_GRID = np.linspace(0, 1, 65)


def sketch(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute one row of registers for each set `hashes[offsets[i]:offsets[i + 1]]`. Empty sets get all zeros."""
    sizes = np.diff(offsets)
    elements = (hashes >> np.uint64(32)).astype(np.uint32)
    nonempty = np.flatnonzero(sizes)
    min_hashes = np.empty((NUM_REGISTERS, len(nonempty)), np.uint32)
    for block in split_by_size(sizes[nonempty], _CACHED_ELEMENTS):
        starts = offsets[nonempty[block]]
        block_elements = elements[starts[0] : offsets[nonempty[block][-1] + 1]]
        starts = starts - starts[0]
        hash_buffer = np.empty_like(block_elements)
        for register, multiplier in enumerate(_MULTIPLIERS):
            min_hashes[register, block] = np.minimum.reduceat(
                np.multiply(block_elements, multiplier, out=hash_buffer), starts
            )

    # The uniform-to-exponential transform is monotonic, so only the minimum needs to be transformed.
    exponential = -np.log1p(-(min_hashes.T + 0.5) / 2**32) / RATE
    registers = np.zeros((len(sizes), NUM_REGISTERS), np.uint16)
    registers[nonempty] = np.clip(
        np.floor(1 - np.log(exponential) / math.log(BASE)), 0, MAX_REGISTER_VALUE
    )
    return registers


def merge(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Merge two sketches into the sketch of the union of their sets."""
    return np.maximum(first, second)


def choose_band_width(threshold: float) -> int:
    """Return the largest LSH band width that meets `FALSE_NEGATIVE_RATE` at `threshold`, or 1 if none does."""
    widths = range(1, NUM_REGISTERS + 1)
    return max(
        (
            width
            for width in widths
            if (1 - threshold**width) ** (NUM_REGISTERS // width) <= FALSE_NEGATIVE_RATE
        ),
        default=1,
    )


def compute_band_keys(registers: np.ndarray, width: int) -> np.ndarray:
    """Compute each sketch's LSH bucket keys by hashing each band's number and register values."""
    n_bands = NUM_REGISTERS // width
    keys = np.tile(np.arange(1, n_bands + 1, dtype=np.uint64), (len(registers), 1))
    for position in range(width):
        keys = hash_pairs(
            keys, registers[:, position * n_bands : (position + 1) * n_bands]
        )
    return keys.view(np.int64)


def estimate_similarity(
    query: np.ndarray,
    candidates: np.ndarray,
    query_size: int,
    candidate_sizes: np.ndarray,
) -> np.ndarray:
    """Return the maximum likelihood Jaccard similarity of the query to each candidate, given sketches and set sizes."""
    similarities = _feasible_similarities(query_size, candidate_sizes)
    best = _log_likelihoods(
        query, candidates, query_size, candidate_sizes, similarities
    ).argmax(axis=1)
    return similarities[np.arange(len(candidates)), best]


def find_similar_candidates(
    query: np.ndarray,
    candidates: np.ndarray,
    query_size: int,
    candidate_sizes: np.ndarray,
    threshold: float,
) -> np.ndarray:
    """Return the indices of `candidates` whose estimated similarity is not significantly below `threshold`."""
    # Prefilter on set sizes and Hoeffding's bound on the number of equal registers to skip estimating most pairs.
    min_equal_registers = NUM_REGISTERS * threshold - math.sqrt(
        NUM_REGISTERS * -math.log(FALSE_NEGATIVE_RATE) / 2
    )
    passes_size_filter = np.minimum(query_size, candidate_sizes) >= (
        threshold - 1e-9
    ) * np.maximum(query_size, candidate_sizes)
    indices = np.flatnonzero(
        passes_size_filter
        & ((candidates == query).sum(axis=1, dtype=np.uint16) >= min_equal_registers)
    )
    if not len(indices):
        return indices
    similarities = _feasible_similarities(query_size, candidate_sizes[indices])
    similarities[:, 0] = np.minimum(threshold, similarities[:, -1])
    log_likelihoods = _log_likelihoods(
        query, candidates[indices], query_size, candidate_sizes[indices], similarities
    )
    match_log_likelihood = np.where(
        similarities >= similarities[:, :1], log_likelihoods, -np.inf
    ).max(axis=1)
    return indices[
        match_log_likelihood - log_likelihoods.max(axis=1)
        >= math.log(FALSE_NEGATIVE_RATE)
    ]


def _feasible_similarities(query_size: int, candidate_sizes: np.ndarray) -> np.ndarray:
    return np.outer(
        np.minimum(query_size, candidate_sizes)
        / np.maximum(query_size, candidate_sizes),
        _SIMILARITY_GRID,
    )


def _log_likelihoods(
    query: np.ndarray,
    candidates: np.ndarray,
    query_size: int,
    candidate_sizes: np.ndarray,
    similarities: np.ndarray,
) -> np.ndarray:
    """Return the joint log-likelihood of the greater, less and equal register counts, per candidate and similarity."""
    n_greater = (query > candidates).sum(axis=1, keepdims=True)
    n_less = (query < candidates).sum(axis=1, keepdims=True)
    size_fraction = (query_size / (query_size + candidate_sizes))[:, None]
    p_greater = _higher_register_probability(
        size_fraction - (1 - size_fraction) * similarities
    )
    p_less = _higher_register_probability(
        1 - size_fraction - size_fraction * similarities
    )
    n_equal = NUM_REGISTERS - n_greater - n_less
    p_equal = 1 - p_greater - p_less
    return (
        n_greater * np.log(p_greater)
        + n_less * np.log(p_less)
        + n_equal * np.log(p_equal)
    )


def _higher_register_probability(unique_fraction: np.ndarray) -> np.ndarray:
    """Return the probability that a set's register exceeds another's, given the fraction of the union unique to it."""
    return -np.log1p(
        -np.maximum(unique_fraction, 1e-12) * (BASE - 1) / BASE
    ) / math.log(BASE)
