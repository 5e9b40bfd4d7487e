"""Quality rules as a short-circuit cascade: a text meets a rule only if it has passed all earlier ones.

The order cannot change a verdict, only its cost. `plan_cascade` therefore times every rule on a sample, and puts first
the rule that rejects most per second, then the one that rejects most of the rest, and so on. No text is shuffled.
"""

import time
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from rosterlake.llm import text_measures as measure
from rosterlake.llm.arrays import iter_text_blocks
from rosterlake.llm.frames import apply_text_udf, sanitize_text

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

_SAMPLE_ROWS_PER_TASK = 500
_METRICS = (
    measure.n_words,
    measure.word_chars,
    measure.n_symbols,
    measure.n_dup_lines,
    measure.n_repeat_words,
)


class Rule(NamedTuple):
    """`rejects` tells for each of an Arrow array of texts, none of them null, whether it must go."""

    name: str
    rejects: Callable[[pa.Array], np.ndarray]


class Step(NamedTuple):
    """A rule with its measured CPU time per text, and the share of the texts reaching it that it rejects."""

    rule: Rule
    seconds_per_text: float
    rejected_share: float


def _has_many_repeated_phrases(texts: pa.Array) -> np.ndarray:
    return 100 * measure.n_repeat_words(texts) > MAX_REPEAT_PERCENT * measure.n_words(
        texts
    )


def _has_odd_word_length(texts: pa.Array) -> np.ndarray:
    chars = measure.word_chars(texts)
    words = measure.n_words(texts)
    return (chars < 2 * words) | (chars > 20 * words)


def _has_mostly_repeated_lines(texts: pa.Array) -> np.ndarray:
    lines, distinct = measure.line_counts(texts)
    return lines > 3 * distinct


RULES = (
    Rule("repeated_phrases", _has_many_repeated_phrases),
    Rule(
        "stutter",
        lambda texts: 2 * measure.n_doubled_words(texts) > measure.n_words(texts),
    ),
    Rule("repeated_lines", _has_mostly_repeated_lines),
    Rule("too_short", lambda texts: measure.n_words(texts) < MIN_WORDS),
    Rule("odd_word_length", _has_odd_word_length),
    Rule(
        "many_symbols",
        lambda texts: 4 * measure.n_symbols(texts) > measure.n_words(texts),
    ),
    Rule(
        "mostly_capitals",
        lambda texts: 2 * measure.n_capitals(texts) > measure.word_chars(texts),
    ),
)


def filter_documents(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """The rows whose whole `text` no rule rejects, with all their columns.

    A null text is empty, which the standard rules reject as too short. Each row stands alone, so repeated rows share
    their fate. No rows give no rows.
    """
    return docs.where(passes_rules(plan_cascade(docs, rules)))


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    sample_rows: int = 2000,
    seed: int = 0,
) -> list[Step]:
    """Order `rules` by rejection per cost, as measured on about `sample_rows` random texts.

    Rules that reject nothing of what is left come last, the cheapest first. Without rows, the given order stays.
    """

    def try_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in (
            batch["text"][block]
            for batch in batches
            for block in iter_text_blocks(batch["text"])
        ):
            verdicts, seconds = [], []
            for rule in rules:
                started = time.thread_time()
                verdicts.append(rule.rejects(texts))
                seconds.append((time.thread_time() - started) / len(texts))
            yield pa.record_batch(
                {
                    "rejected": np.column_stack(verdicts).tolist(),
                    "seconds": [seconds] * len(texts),
                }
            )

    sample = docs.select("text").sample(
        min(1.0, sample_rows / max(docs.count(), 1)), seed
    )
    gathered = sample.select(sanitize_text().alias("text")).repartition(
        1 + sample_rows // _SAMPLE_ROWS_PER_TASK
    )
    trials = (
        gathered.mapInArrow(
            try_all, "rejected array<boolean>, seconds array<double>"
        ).collect()
        if rules
        else []
    )
    if not trials:
        return [Step(rule, 0.0, 0.0) for rule in rules]
    rejected, seconds = (np.array(column) for column in zip(*trials))
    return order_rules(rules, rejected, seconds.mean(axis=0))


def order_rules(
    rules: Sequence[Rule], rejected: np.ndarray, seconds: np.ndarray
) -> list[Step]:
    """`rejected[t, r]` tells whether rule `r` rejects text `t`. Each rule is rated on the texts that would reach it."""
    waiting, steps = list(range(len(rules))), []
    while waiting:
        shares = rejected.sum(axis=0) / max(len(rejected), 1)
        merits = list(zip(shares / np.maximum(seconds, 1e-12), -seconds))
        best = max(waiting, key=merits.__getitem__)
        steps.append(Step(rules[best], float(seconds[best]), float(shares[best])))
        waiting.remove(best)
        rejected = rejected[~rejected[:, best]]
    return steps


def passes_rules(cascade: Sequence[Step], text: Column | str = "text") -> Column:
    """Whether no rule rejects the text. Never null."""
    return first_rejection_reason(cascade, text).isNull()


def first_rejection_reason(
    cascade: Sequence[Step], text: Column | str = "text"
) -> Column:
    """The name of the first rule that rejects the text, or null. Unlike the verdict, it depends on the order."""
    rules = [step.rule for step in cascade]
    return apply_text_udf(lambda texts: run_cascade(rules, texts), "string", text)


def run_cascade(rules: Sequence[Rule], texts: pa.Array) -> pa.Array:
    reasons = np.full(len(texts), None)
    places = np.arange(len(texts))
    for rule in rules:
        if len(texts) and (rejected := rule.rejects(texts)).any():
            reasons[places[rejected]] = rule.name
            texts = texts.filter(~rejected)
            places = places[~rejected]
    return pa.array(reasons, pa.string())


def measures(text: Column | str = "text") -> Column:
    """A struct of `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` and `n_repeat_words`; all 0 for a null text."""
    names = [function.__name__ for function in _METRICS]

    def measure_all(texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            [pa.array(function(texts)) for function in _METRICS], names
        )

    return apply_text_udf(
        measure_all, ", ".join(f"{name} long" for name in names), text
    )
