"""Add up the votes for a block of examples inside its task (see `operators.token_votes`).

The rows arrive sorted by `ORDER`: first a block's examples, which have no `label`, then its tokens' votes label by
label. Only the examples and one label's votes are held, however many labels there are.
"""

from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ORDER = ("scope", "block", "label")

# What a token gives to a label in an example that has no labels, only other labels, or this very label.
VOTE_KINDS = ("if_unlabelled", "if_other", "if_own")

SCHEMA = "scope bigint, example string, labels array<string>, winner string, votes bigint, all_votes bigint"


def tally_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each example with the label that has the most votes, of equals the last. The `winner` is null without a vote."""
    for _, block in groupby(_iter_label_runs(batches), itemgetter(0, 1)):
        parts = (
            pa.Table.from_batches([run[-1] for run in runs])
            for _, runs in groupby(block, itemgetter(2))
        )
        yield from _tally_votes(next(parts), parts).to_batches()


def _iter_label_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """(scope, block, label, rows) for each stretch of a batch in which these three stay the same."""
    for batch in filter(len, batches):
        codes = [
            batch[name].dictionary_encode(null_encoding="encode").indices.to_numpy()
            for name in ORDER
        ]
        changes = np.flatnonzero(np.diff(codes).any(axis=0)) + 1
        for start, end in pairwise([0, *changes.tolist(), len(batch)]):
            yield *(batch[name][start].as_py() for name in ORDER), batch[start:end]


def _tally_votes(examples: pa.Table, votes_by_label: Iterator[pa.Table]) -> pa.Table:
    tokens = _InvertedIndex(examples["tokens"])
    labels = _InvertedIndex(examples["labels"])
    kinds, most, total, winners = np.zeros((4, len(examples)), np.int64)
    kinds[labels.rows] = VOTE_KINDS.index("if_other")
    names = [None]
    for votes in votes_by_label:
        names.append(votes["label"][0].as_py())
        kind = kinds.copy()
        if names[-1] in labels.codes:
            kind[labels.find(names[-1:])[1]] = VOTE_KINDS.index("if_own")
        token, example = tokens.find(votes["token"].to_numpy())
        given = np.stack([votes[name].to_numpy() for name in VOTE_KINDS])[
            kind[example], token
        ]
        got = np.zeros_like(total)
        np.add.at(got, example, given)
        winners[(got >= most) & (got > 0)] = len(names) - 1
        most, total = np.maximum(most, got), total + got
    known = {name: examples[name] for name in ("scope", "example", "labels")}
    return pa.table(
        {
            **known,
            "winner": pa.array(names, pa.string()).take(winners),
            "votes": most,
            "all_votes": total,
        }
    )


class _InvertedIndex:
    """For each value in a column of arrays, the rows that hold it."""

    def __init__(self, column: pa.ChunkedArray):
        arrays = column.combine_chunks()
        values = arrays.flatten().dictionary_encode(null_encoding="encode")
        codes = values.indices.to_numpy()
        self.codes = {
            value: code for code, value in enumerate(values.dictionary.to_pylist())
        }
        self.rows = pc.list_parent_indices(arrays).to_numpy()[
            np.argsort(codes, kind="stable")
        ]
        self.counts = np.bincount(codes)
        self.ends = np.cumsum(self.counts)

    def find(self, values) -> tuple[np.ndarray, np.ndarray]:
        """Every pair of a place in `values` and a row that holds the value there."""
        codes = np.array([self.codes[value] for value in values])
        places = np.repeat(np.arange(len(codes)), self.counts[codes])
        shifts = self.ends[codes] - np.cumsum(self.counts[codes])
        return places, self.rows[np.arange(len(places)) + shifts[places]]
