"""Re-Pair grammar compression (Larsson and Moffat, 2000) of id sequences, with random access to any range."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from rosterlake.llm.arrays import factorize, counts_to_offsets

# The 32-bit golden ratio hash multiplier, and the log2 size of the hash table used to count pairs.
_GOLDEN_RATIO_32 = np.uint32(0x9E3779B1)
_COUNTER_BITS = 20


@dataclass(frozen=True)
class Grammar:
    """A grammar-compressed sequence of ids.

    Symbol `s` represents the id `terminals[s]`; symbols from `len(terminals)` onward represent the pairs in `rules`.
    `lengths` holds the expanded length of each rule, and `sequence` is the input after all replacements.
    """

    terminals: np.ndarray
    rules: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    def __len__(self) -> int:
        return int(self._offsets[-1])

    def extract(self, start: int, stop: int) -> np.ndarray:
        """Return the ids in `[start, stop)`, expanding only the rules that overlap that range."""
        start, stop = max(start, 0), min(stop, len(self))
        ids = np.empty(max(stop - start, 0), "<u4")
        if not len(ids):
            return ids
        first = np.searchsorted(self._offsets, start, "right") - 1
        last = np.searchsorted(self._offsets, stop)
        symbols = self.sequence[first:last].astype(np.int64)
        positions = self._offsets[first:last] - start
        left, right = self.rules.T.astype(np.int64)
        while len(symbols):
            in_range = (positions < len(ids)) & (
                positions + self._symbol_lengths[symbols] > 0
            )
            is_terminal = symbols < len(self.terminals)
            resolved = np.flatnonzero(in_range & is_terminal)
            pending = np.flatnonzero(in_range & ~is_terminal)
            ids[positions[resolved]] = self.terminals[symbols[resolved]]
            rule_ids = symbols[pending] - len(self.terminals)
            positions = positions[pending]
            symbols = np.concatenate([left[rule_ids], right[rule_ids]])
            positions = np.concatenate(
                [positions, positions + self._symbol_lengths[symbols[: len(rule_ids)]]]
            )
        return ids

    def to_bytes(self) -> dict[str, bytes]:
        """Serialize the four arrays as little-endian bytes.

        Ids and lengths use 32 bits. Symbols use 16 bits if they all fit, otherwise 32.
        """
        symbol_dtype = _symbol_dtype(len(self.terminals) + len(self.lengths))
        dtypes = {
            "terminals": "<u4",
            "rules": symbol_dtype,
            "lengths": "<u4",
            "sequence": symbol_dtype,
        }
        return {
            name: getattr(self, name).astype(dtype).tobytes()
            for name, dtype in dtypes.items()
        }

    @classmethod
    def from_bytes(
        cls, terminals: bytes, rules: bytes, lengths: bytes, sequence: bytes
    ) -> "Grammar":
        symbol_dtype = _symbol_dtype((len(terminals) + len(lengths)) // 4)
        return cls(
            np.frombuffer(terminals, "<u4"),
            np.frombuffer(rules, symbol_dtype).reshape(-1, 2),
            np.frombuffer(lengths, "<u4"),
            np.frombuffer(sequence, symbol_dtype),
        )

    @cached_property
    def _symbol_lengths(self) -> np.ndarray:
        return np.concatenate([np.ones(len(self.terminals), np.int64), self.lengths])

    @cached_property
    def _offsets(self) -> np.ndarray:
        return counts_to_offsets(self._symbol_lengths[self.sequence])


def compress(ids: np.ndarray, min_uses: int = 5, min_gain: float = 0.03) -> Grammar:
    """Replace frequent pairs with new symbols until a pass shrinks the sequence by a fraction of at most `min_gain`.

    The classic algorithm replaces one pair at a time, most frequent first. Here, each pass replaces every occurrence
    that is more frequent than both pairs it overlaps, since those would have been replaced first anyway. A rule takes
    as much space as four symbols, so it is only created if it is used at least `min_uses` times.
    """
    is_used = np.bincount(ids) > 0
    terminals = np.flatnonzero(is_used)
    sequence = (np.cumsum(is_used, dtype=np.int32) - 1)[ids]
    rules = np.empty((0, 2), np.int64)
    lengths = np.ones(len(terminals), np.int64)
    while len(sequence) > 1:
        previous_length = len(sequence)
        sequence, pairs = _replace_pairs(sequence, len(lengths), min_uses)
        rules = np.concatenate([rules, pairs])
        lengths = np.concatenate([lengths, lengths[pairs].sum(axis=1)])
        if previous_length - len(sequence) <= min_gain * previous_length:
            break
    return Grammar(terminals, rules, lengths[len(terminals) :], sequence)


def _replace_pairs(
    sequence: np.ndarray, n_symbols: int, min_uses: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run one replacement pass, returning the shortened sequence and the pairs that its new symbols represent."""
    frequency = _pair_frequencies(sequence)
    is_local_max = frequency >= min_uses
    is_local_max[1:] &= frequency[1:] >= frequency[:-1]
    is_local_max[:-1] &= frequency[:-1] >= frequency[1:]
    positions = _drop_overlapping_pairs(np.flatnonzero(is_local_max))

    pairs, pair_ids = factorize(
        sequence[positions].astype(np.int64) * n_symbols + sequence[positions + 1]
    )
    is_rule = np.bincount(pair_ids, minlength=len(pairs)) >= min_uses
    to_replace = np.flatnonzero(is_rule[pair_ids])
    positions = positions[to_replace]
    pair_ids = pair_ids[to_replace]

    replaced = sequence.copy()
    keep_mask = np.ones(len(sequence), bool)
    replaced[positions] = (np.cumsum(is_rule, dtype=np.int32) + (n_symbols - 1))[
        pair_ids
    ]
    keep_mask[positions + 1] = False
    return replaced.compress(keep_mask), np.column_stack(
        np.divmod(pairs[is_rule], n_symbols)
    )


def _pair_frequencies(sequence: np.ndarray) -> np.ndarray:
    """Estimate the frequency of the pair at each position by hashing. Collisions only raise a pair's priority."""
    symbols = sequence.view(np.uint32)
    buckets = symbols[:-1] * _GOLDEN_RATIO_32
    buckets ^= symbols[1:]
    buckets *= _GOLDEN_RATIO_32
    buckets >>= 32 - _COUNTER_BITS
    buckets = buckets.astype(np.intp)
    return np.bincount(buckets).astype(np.int32).take(buckets)


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair, starting with the first, in each run of pairs that overlap due to tied frequencies."""
    tied = np.flatnonzero(np.diff(positions) == 1) + 1
    run_start = np.maximum.accumulate(np.where(np.diff(tied, prepend=-1) > 1, tied, 0))
    return np.delete(positions, tied[(tied - run_start) % 2 == 0])


def _symbol_dtype(n_symbols: int) -> str:
    return "<u2" if n_symbols <= 1 << 16 else "<u4"
