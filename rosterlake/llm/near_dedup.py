"""Near-duplicate document detection using the Jaccard similarity of word shingle sets.

1. Compute a `setsketch` for each text and deduplicate identical sets to one representative.
2. Assign representatives that match on a band of registers to the same LSH bucket.
3. Find candidate pairs within each bucket using the joint likelihood estimate, and merge them into clusters. Small
   buckets are processed first. Large buckets, caused by common passages or templates, are then pruned of any cluster
   found so far that has too many unique shingles to match anything in the bucket.
4. Verify matches within each cluster on the full shingle sets. Only clustered texts are read a second time.

No step enumerates all pairs in a group or loads a large group into one task; see
`components.find_components_within_groups`.
"""

from collections.abc import Callable
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlake.llm import setsketch
from rosterlake.llm.arrays import (
    from_byte_buffer,
    factorize,
    to_byte_buffer,
    hash_strings,
    hash_ngrams,
    counts_to_offsets,
    split_words,
)
from rosterlake.llm.components import (
    connected_components,
    find_components_within_groups,
    split_count,
)
from rosterlake.llm.frames import (
    aggregate_groups,
    bloom_filter_join,
    join_group_totals,
    pack_rows,
    apply_text_udf,
    store,
    unpack_rows,
    with_totals,
)
from rosterlake.operators.joins import lookup_join, union_all
from rosterlake.operators.sizing import repartition_if_small


def group_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns one row per input row with `doc_id`, `n_shingles`, `component_id` (the smallest id in the component) and
    `kept` (whether that id is the row's own).

    Each text is represented by the 64-bit hashes of its distinct shingles of `shingle_words` words, after ASCII
    lowercasing; a shorter text is a single shingle. Documents match if their Jaccard similarity is at least
    `threshold`. There are no false positives. The false negative rate is about one in a million at the threshold, and
    far lower above it.

    Null or blank texts have an empty shingle set and match nothing. Rows with a null id also match nothing; they are
    kept and have no component. Rows with the same id share a component, whether or not they are duplicates. Other
    columns are ignored, texts are never truncated, and empty input produces empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1.")
    texts = repartition_if_small(
        docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    )
    sketches = store(
        texts.select(
            "id", _sketch_column(shingle_words, threshold).alias("sketch")
        ).select("id", "sketch.*")
    )

    valid_sketches = sketches.where("id IS NOT NULL AND n_shingles > 0")
    sketch_aggs = (
        F.first(name).alias(name) for name in ("n_shingles", "registers", "bands")
    )
    distinct_sets = store(
        aggregate_groups(
            valid_sketches, ["digest"], F.min("id").alias("id"), *sketch_aggs
        )
    )
    clusters = _find_candidate_clusters(distinct_sets, texts, shingle_words, threshold)
    return _build_document_results(
        sketches,
        distinct_sets,
        _find_verified_components(clusters, texts, shingle_words, threshold),
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Return the rows whose id `group_near_duplicates` marks as kept, preserving all columns."""
    duplicate_ids = (
        group_near_duplicates(docs, threshold, shingle_words)
        .where("NOT kept")
        .select("doc_id")
        .distinct()
    )
    return unpack_rows(
        lookup_join(
            pack_rows(docs, F.col("doc_id")),
            store(duplicate_ids),
            "doc_id",
            "left_anti",
        )
    )


def _find_candidate_clusters(
    distinct_sets: DataFrame, texts: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Return the connected components of pairs that share a bucket and pass the sketch similarity test."""
    matcher_args = distinct_sets.select("id", "n_shingles", "registers"), partial(
        _build_sketch_matcher, threshold
    )
    buckets = _find_candidate_buckets(
        distinct_sets.select(F.explode("bands").alias("group"), "id", "n_shingles")
    )
    initial_clusters = find_components_within_groups(
        buckets.where("n_pieces = 1"), *matcher_args
    )
    large_buckets = buckets.where("n_pieces > 1").select("group", "id", "n_shingles")
    if large_buckets.isEmpty():
        return initial_clusters
    bounds = _compute_overlap_bounds(
        large_buckets.select("id").distinct(), initial_clusters, texts, shingle_words
    )
    additional_clusters = find_components_within_groups(
        _find_candidate_buckets(
            _prune_by_overlap_bounds(large_buckets, bounds, threshold)
        ),
        *matcher_args
    )
    return connected_components(initial_clusters.unionByName(additional_clusters))


def _find_verified_components(
    clusters: DataFrame, texts: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Return the connected components of pairs that share a cluster and match on exact Jaccard similarity."""
    members = clusters.selectExpr(
        "component AS group", "explode(array(id, component)) AS id"
    ).distinct()
    shingled = (
        bloom_filter_join(texts, members, ["id"])
        .distinct()
        .withColumn("set", _shingle_set_column(shingle_words))
    )
    full_sets = store(shingled.select("group", "id", "set.*")).where("n_shingles > 0")
    group_aggs = split_count(8 * F.col("n_shingles")), _representative()
    members_with_totals = with_totals(
        full_sets.select("group", "id", "n_shingles"), ["group"], *group_aggs
    )
    return find_components_within_groups(
        store(members_with_totals),
        full_sets.drop("group"),
        partial(_build_exact_matcher, threshold),
    )


def _find_candidate_buckets(entries: DataFrame) -> DataFrame:
    """Return the members of non-singleton buckets, deduplicating buckets with identical membership."""
    bucket_aggs = (
        F.bit_xor(F.xxhash64("id")).alias("roster"),
        split_count(F.lit(2 * setsketch.NUM_REGISTERS)),
        _representative(),
    )
    shared_buckets = aggregate_groups(entries, ["group"], *bucket_aggs).where(
        "n_members > 1"
    )
    dedup_aggs = (F.min(name).alias(name) for name in ("group", "hub"))
    distinct_buckets = (
        shared_buckets.groupBy("roster", "n_members", "n_pieces")
        .agg(*dedup_aggs)
        .drop("roster")
    )
    return store(join_group_totals(entries, store(distinct_buckets), ["group"]))


def _representative() -> Column:
    """Select the member with the fewest shingles: among texts from one template, it is the most similar to the rest."""
    return F.min_by("id", "n_shingles").alias("hub")


def _compute_overlap_bounds(
    ids: DataFrame, clusters: DataFrame, texts: DataFrame, shingle_words: int
) -> DataFrame:
    """Bound the shingle overlap between each id's texts and those of the `ids` outside its cluster (`family`).

    Each text has at least `least_size` shingles and shares at most `n_shared` with those other texts. The bounds are
    computed per cluster, which avoids joining shingles back to their texts.
    """

    def build_shingle_lists(block: pa.Array) -> pa.Array:
        hashes, offsets = build_shingle_sets(block, shingle_words)
        return pa.ListArray.from_arrays(offsets.astype(np.int32), hashes.view(np.int64))

    cluster_members = clusters.selectExpr(
        "explode(array(id, component)) AS id", "component"
    ).distinct()
    membership_exprs = (
        "id",
        "coalesce(component, id) AS family",
        "component IS NULL AS is_alone",
    )
    members = store(
        ids.join(cluster_members.hint("merge"), "id", "left").selectExpr(
            *membership_exprs
        )
    )
    shingles = apply_text_udf(build_shingle_lists, "array<long>").alias("shingles")
    shingle_sets = store(
        bloom_filter_join(texts, members, ["id"]).select("family", "is_alone", shingles)
    )

    def explode_shingles(condition: str) -> DataFrame:
        return shingle_sets.where(condition).selectExpr(
            "family", "explode(shingles) AS shingle"
        )

    cluster_shingles = explode_shingles("NOT is_alone").distinct()
    shingle_counts = aggregate_groups(
        explode_shingles("is_alone").unionByName(cluster_shingles),
        ["shingle"],
        F.min("family").alias("family"),
    )
    contributions = [
        shingle_sets.selectExpr(
            "family",
            "if(is_alone, size(shingles), 0) AS n_shared",
            "size(shingles) AS size",
        ),
        cluster_shingles.selectExpr("family", "1 AS n_shared"),
        shingle_counts.where("n_members = 1").selectExpr("family", "-1 AS n_shared"),
    ]
    cluster_aggs = (
        F.sum("n_shared").alias("n_shared"),
        F.min("size").alias("least_size"),
        F.count("size").alias("n_members"),
    )
    bounds = store(union_all(contributions).groupBy("family").agg(*cluster_aggs))
    return store(
        join_group_totals(members, bounds, ["family"]).select(
            "id", "n_shared", "least_size"
        )
    )


def _prune_by_overlap_bounds(
    entries: DataFrame, bounds: DataFrame, threshold: float
) -> DataFrame:
    """Keep the members that could reach `threshold` with a member of another cluster in the same bucket.

    The intersection has at most `n_shared` shingles, and the union contains all of the member's shingles plus those
    unique to the other member.
    """
    min_unique = F.greatest(
        F.min(F.col("least_size") - F.col("n_shared")), F.lit(0)
    ).alias("least_own")
    entries_with_bounds = with_totals(
        lookup_join(entries, bounds, "id", "inner"), ["group"], min_unique
    )
    can_reach_threshold = F.col("n_shared") >= (threshold - 1e-9) * (
        F.col("least_size") + F.col("least_own")
    )
    return store(entries_with_bounds.where(can_reach_threshold).select(entries.columns))


def _build_document_results(
    sketches: DataFrame, distinct_sets: DataFrame, components: DataFrame
) -> DataFrame:
    duplicated_sets = distinct_sets.where("n_members > 1").selectExpr(
        "digest", "n_members", "id AS component"
    )
    exact_duplicates = join_group_totals(
        sketches.select("id", "digest"), duplicated_sets, ["digest"]
    ).where("id > component")
    all_components = connected_components(
        components.unionByName(exact_duplicates.select("id", "component"))
    )
    return lookup_join(
        sketches.select("id", "n_shingles"), all_components, "id"
    ).selectExpr(
        "id AS doc_id",
        "n_shingles",
        "coalesce(component, id) AS component_id",
        "component IS NULL AS kept",
    )


def _sketch_column(shingle_words: int, threshold: float) -> Column:
    band_width = setsketch.choose_band_width(threshold)

    def compute_sketches(texts: pa.Array) -> pa.Array:
        hashes, offsets = build_shingle_sets(texts, shingle_words)
        registers = setsketch.sketch(hashes, offsets)
        columns = {
            "n_shingles": np.diff(offsets),
            "digest": [
                xxhash.xxh3_128_digest(hashes[start:stop])
                for start, stop in pairwise(offsets)
            ],
            "registers": _serialize_registers(registers),
            "bands": list(setsketch.compute_band_keys(registers, band_width)),
        }
        return pa.record_batch(columns).to_struct_array()

    return apply_text_udf(
        compute_sketches,
        "n_shingles long, digest binary, registers binary, bands array<long>",
    )


def _shingle_set_column(shingle_words: int) -> Column:
    def compute_full_sets(texts: pa.Array) -> pa.Array:
        hashes, offsets = build_shingle_sets(texts, shingle_words)
        columns = {
            "n_shingles": np.diff(offsets),
            "registers": _serialize_registers(setsketch.sketch(hashes, offsets)),
            "shingles": from_byte_buffer(hashes, offsets),
        }
        return pa.record_batch(columns).to_struct_array()

    return apply_text_udf(
        compute_full_sets, "n_shingles long, registers binary, shingles binary"
    )


def build_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes in one flat array, along with the per-text offsets."""
    words = split_words(pc.ascii_lower(texts))
    ngram_hashes = hash_ngrams(
        hash_strings(words.vocabulary)[words.ids], words.counts, shingle_words
    )
    shingle_sets = []
    for start, stop in pairwise(words.offsets.tolist()):
        hashes = np.sort(
            ngram_hashes[max(start, min(start + shingle_words, stop) - 1) : stop]
        )
        shingle_sets.append(
            np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])
        )
    return np.concatenate(shingle_sets), counts_to_offsets(
        np.array(list(map(len, shingle_sets)))
    )


def _serialize_registers(registers: np.ndarray) -> pa.Array:
    return from_byte_buffer(
        registers.ravel(), np.arange(len(registers) + 1) * setsketch.NUM_REGISTERS
    )


def _build_sketch_matcher(
    threshold: float, rows: pa.Table
) -> Callable[[int, np.ndarray], np.ndarray]:
    registers = (
        to_byte_buffer(rows["registers"].combine_chunks())[0]
        .view(np.uint16)
        .reshape(len(rows), -1)
    )
    sizes = rows["n_shingles"].to_numpy()

    def find_matches(row: int, candidates: np.ndarray) -> np.ndarray:
        return candidates[
            setsketch.find_similar_candidates(
                registers[row],
                registers[candidates],
                sizes[row],
                sizes[candidates],
                threshold,
            )
        ]

    return find_matches


def _build_exact_matcher(
    threshold: float, rows: pa.Table
) -> Callable[[int, np.ndarray], np.ndarray]:
    sketch_matcher = _build_sketch_matcher(threshold, rows)
    sizes = rows["n_shingles"].to_numpy()
    distinct_shingles, shingle_ids = factorize(
        to_byte_buffer(rows["shingles"].combine_chunks())[0].view(np.uint64)
    )
    shingle_sets = pa.LargeListArray.from_arrays(counts_to_offsets(sizes), shingle_ids)
    threshold_ratio = Fraction(threshold).limit_denominator(10**6)

    def find_matches(row: int, candidates: np.ndarray) -> np.ndarray:
        candidates = sketch_matcher(row, candidates)
        if not len(candidates):
            return candidates
        shingle_mask = np.zeros(len(distinct_shingles), np.int32)
        shingle_mask[shingle_sets[row].values.to_numpy()] = 1
        n_shared = np.add.reduceat(
            shingle_mask.take(shingle_sets.take(candidates).values.to_numpy()),
            counts_to_offsets(sizes[candidates])[:-1],
        )
        return candidates[
            threshold_ratio.denominator * n_shared
            >= threshold_ratio.numerator * (sizes[row] + sizes[candidates] - n_shared)
        ]

    return find_matches
