"""Toxic span tagging with a linear-chain conditional random field (CRF), and document scoring from token marginals.

`fit_tagger` trains on token labels. If only document labels are available, `label_tokens` derives weak token labels.
Both use bounded samples; `tag_documents` processes every text in full and adds no shuffle.
"""

import re
import string
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterlake.llm import crf
from rosterlake.llm.arrays import TokenizedTexts, counts_to_offsets, split_words
from rosterlake.llm.frames import (
    WORD_PATTERN,
    evaluate_once,
    apply_text_udf,
    store,
    sanitize_text,
    with_struct_fields,
)
from rosterlake.operators.joins import lookup_join, union_all
from rosterlake.operators.sizing import repartition_if_small

STEM_SIZES = (3, 4, 5)

# Word features as slice bounds: the empty string (bias term), the full word, its stems (prefixes) and its suffix.
_FEATURE_SLICES = ((0, 0), (0, None), *((0, size) for size in STEM_SIZES), (-3, None))
# Score documents on their top k tokens only, so that low probabilities cannot accumulate in a long text.
_TOP_K_TOKENS = 3
# A single toxic word gets full weight in texts of up to this many words; beyond that, its weight decays with length.
_SHORT_TEXT_WORDS = 50
_SPAN_TYPE = pa.list_(
    pa.struct({"start": pa.int64(), "end": pa.int64(), "probability": pa.float64()})
)


class Tagger(NamedTuple):
    """A fitted CRF: the training `values` and `weights` per feature type, and the `coupling` between adjacent tags."""

    values: list[pa.Array]
    weights: list[np.ndarray]
    coupling: float


def label_tokens(
    docs: DataFrame,
    labels: DataFrame,
    docs_per_class: int = 4000,
    min_purity: float = 0.9,
    min_evidence: float = 8.0,
) -> DataFrame:
    """Build training examples for `fit_tagger` from `labels` that mark each `doc_id` as `toxic` (1) or clean (0).

    Samples up to `docs_per_class` ids per class by hash and removes near-duplicates. A word or stem is a cue if at
    least `min_purity` of the texts containing it are toxic, with a log-likelihood ratio of at least `min_evidence`
    against the base rate. Each cue in a toxic text is labelled unless another has over five times its evidence.
    Toxic texts with no cues are dropped because their toxic tokens cannot be located.

    Null ids and labels are ignored, and conflicting labels resolve to toxic. Empty `labels` yield no examples.
    """
    doc_labels = labels.select("doc_id", F.col("toxic").cast("boolean")).dropna()
    doc_labels = doc_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sampled_labels = _sample_per_class(doc_labels, F.xxhash64("doc_id"), docs_per_class)
    texts = repartition_if_small(
        docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    )
    sample = store(
        texts.select("toxic", sanitize_text().alias("text"))
        .groupBy(
            "toxic",
            evaluate_once(_normalized_words(), _min_shingle_hash).alias("family"),
        )
        .agg(F.min("text").alias("text"))
    )
    cues = _select_cues(sample, min_purity, min_evidence)

    toxic_df = sample.where("toxic")
    tokens = toxic_df.select(
        "family", F.posexplode(_normalized_words()).alias("position", "word")
    )
    cue_matches = lookup_join(
        tokens.withColumn("cue", F.explode(_word_and_stems(F.col("word")))),
        cues,
        "cue",
        "inner",
    )
    positions = (
        cue_matches.withColumn(
            "strongest", F.max("evidence").over(Window.partitionBy("family"))
        )
        .where("5 * evidence >= strongest")
        .groupBy("family")
        .agg(F.sort_array(F.collect_set("position")).alias("toxic_tokens"))
    )
    clean_df = sample.where("NOT toxic").select(
        "text", F.array().cast("array<int>").alias("toxic_tokens")
    )
    return (
        toxic_df.join(positions, "family")
        .select("text", "toxic_tokens")
        .unionByName(clean_df)
    )


def fit_tagger(
    examples: DataFrame,
    texts_per_class: int = 4000,
    chars_per_class: int = 2_000_000,
    penalty: float = 0.1,
) -> Tagger:
    """Train a tagger on rows of `text` and `toxic_tokens`, the zero-based positions of its toxic words.

    The model is fitted on the driver, on whole texts sampled by hash. Each class (with and without toxic words) is
    capped at `texts_per_class` texts and `chars_per_class` total characters. Null texts and lists are treated as empty,
    out-of-range positions are ignored, and rows are deduplicated. With no toxic tokens, the tagger flags nothing.
    """
    positions = F.array_compact(
        F.coalesce(F.col("toxic_tokens").cast("array<long>"), F.array())
    )
    df = store(
        examples.select(
            sanitize_text().alias("text"), positions.alias("positions")
        ).distinct()
    )
    df = df.select(
        "*",
        F.xxhash64("text", "positions").alias("lot"),
        (F.size("positions") > 0).alias("toxic"),
    )
    sizes = df.select("toxic", "lot", F.length("text").alias("size")).where(
        F.col("size").between(1, chars_per_class)
    )
    sampled_keys = _sample_per_class(sizes, F.col("lot"), texts_per_class)
    cumulative_chars = F.sum("size").over(Window.partitionBy("toxic").orderBy("lot"))
    sampled_keys = sampled_keys.withColumn("so_far", cumulative_chars).where(
        F.col("so_far") <= chars_per_class
    )
    sample = (
        df.join(F.broadcast(sampled_keys.select("lot")), "lot", "left_semi")
        .toArrow()
        .sort_by("lot")
    )
    return _fit_local_tagger(
        sample["text"].combine_chunks(), sample["positions"].to_pylist(), penalty
    )


def tag_documents(
    docs: DataFrame, tagger: Tagger, span_threshold: float = 0.3
) -> DataFrame:
    """Add a `toxicity` score in [0, 1] and the `toxic_spans` for each `text`.

    Toxicity is the probability that at least two of the top three tokens are toxic, plus the probability that exactly
    one is, with the latter discounted by text length.

    A span is a run of consecutive tokens with probability of at least `span_threshold`. It holds `start` and `end` code
    point offsets (end-exclusive) and its maximum token `probability`.

    Null or empty texts get toxicity 0 and no spans. Each text is tagged independently as one sequence, regardless of
    length. Existing columns are preserved unless they share an output column's name. Empty input yields no rows.
    """
    tagger_bc = docs.sparkSession.sparkContext.broadcast(tuple(tagger))
    result_type = "toxicity double, toxic_spans array<struct<start: long, end: long, probability: double>>"
    return with_struct_fields(
        docs,
        apply_text_udf(
            lambda texts: _tag_texts(texts, Tagger(*tagger_bc.value), span_threshold),
            result_type,
        ),
    )


def _sample_per_class(df: DataFrame, sort_key: Column, n_rows: int) -> DataFrame:
    return union_all(
        df.where(F.col("toxic") == is_toxic).orderBy(sort_key).limit(n_rows)
        for is_toxic in (True, False)
    )


def _normalized_words() -> Column:
    words = F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0)
    return F.transform(
        words, lambda word: F.btrim(F.lower(word), F.lit(string.punctuation))
    )


def _word_and_stems(word: Column) -> Column:
    """Return the word and its stems. Stems get a trailing space so they cannot collide with whole words."""
    return F.array(
        word, *(F.concat(F.substring(word, 1, size), F.lit(" ")) for size in STEM_SIZES)
    )


def _min_shingle_hash(words: Column) -> Column:
    """Compute a MinHash over five-word shingles. Near-duplicates usually get the same value."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - 4, F.lit(1)))
    return F.array_min(
        F.transform(starts, lambda start: F.xxhash64(F.slice(words, start, 5)))
    )


def _select_cues(
    sample: DataFrame, min_purity: float, min_evidence: float
) -> DataFrame:
    candidate_cues = F.array_distinct(
        F.flatten(F.transform(_normalized_words(), _word_and_stems))
    )
    counts = store(
        repartition_if_small(sample)
        .select("toxic", F.explode(candidate_cues).alias("cue"))
        .groupBy("cue")
        .agg(F.count("*").alias("texts"), F.count_if("toxic").alias("toxic_texts"))
    )
    total_count, toxic_count = counts.agg(F.sum("texts"), F.sum("toxic_texts")).first()
    prior = ((toxic_count or 0) + 1) / ((total_count or 0) + 2)
    purity = F.col("toxic_texts") / F.col("texts")
    divergence = purity * F.log(purity / prior) + F.zeroifnull(
        (1 - purity) * F.log((1 - purity) / (1 - prior))
    )
    cues = counts.where((purity >= min_purity) & (purity > prior))
    return cues.select("cue", (F.col("texts") * divergence).alias("evidence")).where(
        F.col("evidence") >= min_evidence
    )


def _extract_features(words: TokenizedTexts) -> list[pa.Array]:
    normalized = pc.utf8_trim(pc.utf8_lower(words.vocabulary), string.punctuation).cast(
        pa.string()
    )
    return [
        pc.utf8_slice_codeunits(normalized, start, stop)
        for start, stop in _FEATURE_SLICES
    ]


def _has_next_token(words: TokenizedTexts) -> np.ndarray:
    has_next = np.ones(len(words.ids), bool)
    has_next[words.offsets[1:][words.counts > 0] - 1] = False
    return has_next


def _fit_local_tagger(
    texts: pa.Array, toxic_tokens: list[list[int]], penalty: float
) -> Tagger:
    words = split_words(texts)
    tags = np.zeros(len(words.ids), bool)
    for offset, count, positions in zip(words.offsets, words.counts, toxic_tokens):
        tags[[offset + position for position in positions if 0 <= position < count]] = (
            True
        )
    if not tags.any():
        return Tagger([pa.array([""])], [np.array([-np.inf])], 0.0)

    encoded = [values.dictionary_encode() for values in _extract_features(words)]
    offsets = counts_to_offsets(
        np.array([len(feature.dictionary) for feature in encoded])
    )
    features = np.column_stack(
        [
            feature.indices.to_numpy() + offset
            for feature, offset in zip(encoded, offsets)
        ]
    )
    weights, coupling = crf.fit(
        features, words.ids, tags, _has_next_token(words), penalty
    )
    return Tagger(
        [feature.dictionary for feature in encoded],
        np.split(weights, offsets[1:-1]),
        coupling,
    )


def _tag_texts(texts: pa.Array, tagger: Tagger, span_threshold: float) -> pa.Array:
    words = split_words(texts)
    word_scores = sum(
        np.append(weights, 0)[pc.index_in(values, vocabulary).fill_null(-1).to_numpy()]
        for values, vocabulary, weights in zip(
            _extract_features(words), tagger.values, tagger.weights
        )
    )
    marginals = crf.forward_backward(
        word_scores[words.ids], tagger.coupling, _has_next_token(words)
    ).marginals

    scores, spans = [], []
    for text, (start, end) in zip(texts, pairwise(words.offsets)):
        probs = marginals[start:end]
        scores.append(_score_toxicity(probs))
        spans.append(
            _find_toxic_spans(text.as_py(), probs, span_threshold)
            if (probs >= span_threshold).any()
            else []
        )
    return pa.StructArray.from_arrays(
        [pa.array(scores), pa.array(spans, _SPAN_TYPE)], ["toxicity", "toxic_spans"]
    )


def _score_toxicity(marginals: np.ndarray) -> float:
    p_none, p_one, p_multiple = 1.0, 0.0, 0.0
    for prob in np.sort(marginals)[-_TOP_K_TOKENS:].tolist():
        p_none, p_one, p_multiple = (
            p_none * (1 - prob),
            p_none * prob + p_one * (1 - prob),
            p_multiple + p_one * prob,
        )
    return min(
        1.0,
        p_multiple + p_one * _SHORT_TEXT_WORDS / max(len(marginals), _SHORT_TEXT_WORDS),
    )


def _find_toxic_spans(
    text: str, marginals: np.ndarray, threshold: float
) -> list[tuple[int, int, float]]:
    boundaries = np.flatnonzero(
        np.diff(marginals >= threshold, prepend=False, append=False)
    ).tolist()
    matches = re.finditer(WORD_PATTERN, text)
    consumed = 0
    spans = []
    for start, end in zip(boundaries[::2], boundaries[1::2]):
        span_matches = list(islice(matches, start - consumed, end - consumed))
        spans.append(
            (
                span_matches[0].start(),
                span_matches[-1].end(),
                marginals[start:end].max(),
            )
        )
        consumed = end
    return spans
