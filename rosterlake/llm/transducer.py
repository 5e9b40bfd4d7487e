"""Streaming byte-pair encoding (BPE) and decoding with bounded memory.

Berglund and van der Merwe, "Formalizing BPE Tokenization" (2023), show that a bounded lookahead is sufficient.
"""

import codecs
from collections.abc import Iterable, Iterator, Sequence
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa

from rosterlake.llm.arrays import to_byte_buffer

# A merge rule as token ids: (left, right, merged).
Merge = tuple[int, int, int]


class MergeTransducer:
    """Streaming BPE encoder whose output matches applying `merges` in order to the whole word.

    `lookahead` bounds how far back unread input can affect tokenization. For any prefix of a word, define the frontier
    as the position up to which the prefix and the full word tokenize identically. A merge `a b` moves the frontier back
    by the length of `a`, and only if `b` can directly follow it at that step. A single pass over the merges, tracking
    for each token how far back a frontier just before it can be, therefore gives a bound that holds for every input.
    """

    def __init__(self, merges: Sequence[Merge]) -> None:
        self._ranks = {
            (left, right): rank for rank, (left, right, _) in enumerate(merges)
        }
        self._results = [result for _, _, result in merges]
        self._lengths: dict[int, int] = {}
        lookaheads: dict[int, int] = {}
        used_tokens: set[int] = set()
        for left, right, result in merges:
            if result in used_tokens:
                raise ValueError(
                    f"Token {result} is used before the merge that makes it, so no lookahead is safe."
                )
            used_tokens.update((left, right))
            self._lengths[result] = self._length(left) + self._length(right)
            lookaheads[left] = max(
                lookaheads.get(left, 0), lookaheads.get(right, 0) + self._length(left)
            )
            lookaheads[result] = max(lookaheads.get(result, 0), lookaheads[left])
        self.lookahead = max(lookaheads.values(), default=0)
        self.window = 2 * self.lookahead + max(self._lengths.values(), default=1)

    def encode(self, symbols: Iterable[int]) -> Iterator[int]:
        """Yield each token once `lookahead` further symbols have been read, buffering at most `window` symbols."""
        symbols = iter(symbols)
        buffer = list(islice(symbols, self.window))
        while len(buffer) == self.window:
            consumed = 0
            for token in self._merged(buffer.copy()):
                if consumed + self._length(token) > self.window - self.lookahead:
                    break
                consumed += self._length(token)
                yield token
            buffer = buffer[consumed:] + list(islice(symbols, consumed))
        yield from self._merged(buffer)

    def _length(self, token: int) -> int:
        return self._lengths.get(token, 1)

    def _merged(self, tokens: list[int]) -> list[int]:
        """Repeatedly apply the lowest-ranked merge at its leftmost match, modifying `tokens` in place."""
        get_rank = self._ranks.get
        no_merge_rank = len(self._results)
        ranks = [get_rank(pair, no_merge_rank) for pair in pairwise(tokens)]
        while ranks and (rank := min(ranks)) < no_merge_rank:
            index = ranks.index(rank)
            tokens[index] = token = self._results[rank]
            del tokens[index + 1], ranks[index]
            if index:
                ranks[index - 1] = get_rank((tokens[index - 1], token), no_merge_rank)
            if index < len(ranks):
                ranks[index] = get_rank((token, tokens[index + 1]), no_merge_rank)
        return tokens


class TextDecoder:
    """Incremental decoder from token ids to text. The output does not depend on how the input is chunked.

    `token_bytes` holds the bytes for each id, with a prefix of `separator_bytes` bytes that is stripped from the first
    token. The only state is whether a token has been seen, plus up to three bytes of an incomplete UTF-8 character.
    Invalid bytes are replaced with U+FFFD, and unknown ids are skipped.
    """

    def __init__(self, token_bytes: pa.Array, separator_bytes: int = 0) -> None:
        self._spellings = token_bytes
        self._separator_bytes = separator_bytes
        self._has_begun, self._incomplete = False, b""

    def feed(self, ids: np.ndarray) -> str:
        """Decode a chunk of ids, buffering any incomplete trailing character."""
        valid_ids = ids[(ids >= 0) & (ids < len(self._spellings))]
        data = to_byte_buffer(self._spellings.take(valid_ids))[0].tobytes()
        if data and not self._has_begun:
            self._has_begun, data = True, data[self._separator_bytes :]
        data = self._incomplete + data
        text, consumed = codecs.utf_8_decode(data, "replace", False)
        self._incomplete = data[consumed:]
        return text

    def finish(self) -> str:
        """Flush any buffered bytes as text and reset the decoder for reuse."""
        remainder = self._incomplete.decode(errors="replace")
        self._has_begun, self._incomplete = False, b""
        return remainder
