"""Exact and near-duplicate line removal using only native Spark expressions.

Two lines within `k` edits become equal once at most `k` characters are deleted from each (Bocek, Hunt and Stiller,
"Fast Similarity Search in Large Dictionaries", 2007), so lines are matched on the hashes of these deletion variants:

1. Reduce exact duplicates to their first occurrence, with map-side aggregation before any shuffle.
2. Prune lines that share none of their `k + 1` segments with another line before generating variants. They cannot have
   a near-duplicate (Li et al., "Pass-Join", 2011), so this causes no false negatives.
3. Generate all variants of the remaining lines. Within a variant, pair each line only with the earliest line that has
   compatible deletion positions, so the number of candidate pairs is linear rather than quadratic.
4. Verify each pair's edit distance on the actual text and drop the later line.
"""

from itertools import combinations, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterlake.llm.frames import (
    evaluate_once,
    document_key,
    aggregate_groups,
    bloom_filter_join,
    join_group_totals,
    pack_rows,
    store,
    unpack_rows,
)
from rosterlake.operators.joins import lookup_join, union_all
from rosterlake.operators.sizing import repartition_if_small, task_count

_DOCUMENT_KEY = ["doc", "version"]
_LINE_KEY = [*_DOCUMENT_KEY, "line_no"]
_WHITE_SPACE = " \t\n\x0b\x0c\r"

# Variants are hashed in blocks of this many characters, so the cost per variant is independent of line length.
_BLOCK_CHARS = 16


def dedup_lines(docs: DataFrame, max_edits: int = 1) -> DataFrame:
    """Remove from each `text` the lines that are within `max_edits` of an earlier line anywhere in the corpus.

    An edit inserts, deletes or replaces a code point. Lines end at "\\n" and are ordered by `doc_id`, then position.
    An earlier line still matches even if it is itself removed. Adds `n_lines` and `n_removed_lines`, which count non-blank
    lines. A line has O(length ** max_edits) variants, so use values above 1 only for short lines.

    Blank lines and null or empty texts are preserved. Null ids sort last. Rows with the same id are ordered by text
    hash; rows with the same id and text are treated as one document and get the same result. Every row is returned.
    Other columns pass through unless overwritten by the two new columns, and empty input yields empty output.
    """
    if max_edits < 0:
        raise ValueError("max_edits must not be negative.")
    keyed_docs = pack_rows(repartition_if_small(docs), *document_key("text"))
    first_occurrences = store(_find_first_occurrences(keyed_docs, max_edits))
    retained_keys = first_occurrences.select(_LINE_KEY)
    if max_edits:
        candidates = _find_candidate_lines(first_occurrences, keyed_docs)
        retained_keys = lookup_join(
            retained_keys,
            store(_find_near_duplicate_lines(candidates, max_edits)),
            _LINE_KEY,
            "left_anti",
        )
    return _rebuild_documents(
        lookup_join(
            keyed_docs, store(_collect_line_numbers(retained_keys)), _DOCUMENT_KEY
        )
    )


def _is_non_blank(line: Column) -> Column:
    return F.ltrim(line, F.lit(_WHITE_SPACE)) != ""


def _split_lines() -> Column:
    return F.split("row.text", "\n")


def _collect_line_numbers(line_keys: DataFrame) -> DataFrame:
    return line_keys.groupBy(_DOCUMENT_KEY).agg(
        F.collect_set("line_no").alias("line_numbers")
    )


def _find_first_occurrences(keyed_docs: DataFrame, max_edits: int) -> DataFrame:
    """Return each distinct line's first occurrence and segment hashes. Lines are grouped by two hashes, not by text."""
    line = F.col("line")
    return (
        keyed_docs.select(
            *_DOCUMENT_KEY, F.posexplode(_split_lines()).alias("line_no", "line")
        )
        .where(_is_non_blank(line))
        .withColumn("length", F.length(line))
        .groupBy(
            F.xxhash64(line),
            F.xxhash64("length", line),
            _segment_hashes(max_edits).alias("segments"),
        )
        .agg(F.min(F.struct(*_LINE_KEY)).alias("place"))
        .select("place.*", "segments")
    )


def _segment_hashes(max_edits: int) -> Column:
    """Return segment hashes such that any two lines within `max_edits` share at least one.

    The shorter line is split into `max_edits + 1` segments. At least one is unchanged and has no more edits than
    segments on either side. Each line hashes the substrings that could match it, for every possible length difference.
    """
    n_segments, hashes = max_edits + 1, []
    for length_diff, segment, shift in product(
        range(n_segments), range(n_segments), range(-max_edits, n_segments)
    ):
        if abs(shift) <= segment and abs(length_diff - shift) <= max_edits - segment:
            start, end = (
                f"int(bigint(length - {length_diff}) * {n} DIV {n_segments})"
                for n in (segment, segment + 1)
            )
            substring = F.expr(
                f"substring(line, {start} + {shift + 1}, {end} - {start})"
            )
            hashes.append(
                F.xxhash64(F.col("length") - length_diff, F.lit(segment), substring)
            )
    return F.array_distinct(F.array(*hashes))


def _find_candidate_lines(
    first_occurrences: DataFrame, keyed_docs: DataFrame
) -> DataFrame:
    """Return the distinct lines that share a segment, with their text and a `line_id` increasing in corpus order."""
    line_segments = first_occurrences.select(
        *_LINE_KEY, F.explode("segments").alias("segment")
    )
    shared_segments = store(
        aggregate_groups(line_segments, ["segment"]).where("n_members > 1")
    )
    candidates_by_doc = store(
        _collect_line_numbers(
            join_group_totals(line_segments, shared_segments, ["segment"], "left_semi")
        )
    )

    def select_lines(lines: Column) -> Column:
        return F.transform(
            "line_numbers",
            lambda n: F.struct(n.alias("line_no"), lines[n].alias("line")),
        )

    candidates = (
        bloom_filter_join(keyed_docs, candidates_by_doc, _DOCUMENT_KEY)
        .select(*_DOCUMENT_KEY, F.inline(evaluate_once(_split_lines(), select_lines)))
        .distinct()
    )
    sorted_candidates = candidates.repartitionByRange(
        task_count(keyed_docs), *_LINE_KEY
    ).sortWithinPartitions(_LINE_KEY)
    return store(
        sorted_candidates.withColumn("line_id", F.monotonically_increasing_id())
    )


def _find_near_duplicate_lines(candidates: DataFrame, max_edits: int) -> DataFrame:
    """Return the keys of lines that are within `max_edits` of an earlier line.

    A deletion at the same variant position in both lines is one substitution, so two lines with `p` and `q` deletions,
    `c` of them in common, are within `p + q - c` edits.
    """
    variant_window = Window.partitionBy("variant")
    common_deletions_window = Window.partitionBy("variant", "common")
    n_deletions = F.size("cuts")
    n_common = F.size("common")
    earliest_by_deletion_count = [
        F.when(
            n_deletions + n_other - n_common <= max_edits,
            F.min(F.when(n_deletions == n_other, F.col("line_id"))).over(
                common_deletions_window
            ),
        )
        for n_other in range(max_edits + 1)
    ]
    index_subsets = (
        indices
        for size in range(max_edits + 1)
        for indices in combinations(range(max_edits), size)
    )
    deletion_subsets = [
        F.array_compact(
            F.array(*(F.get("cuts", n) for n in indices)).cast("array<int>")
        )
        for indices in index_subsets
    ]
    pairs = (
        _generate_deletion_variants(candidates, max_edits)
        .withColumn("n_lines", F.count("*").over(variant_window))
        .where("n_lines > 1")
        .withColumn("common", F.explode(F.array_distinct(F.array(*deletion_subsets))))
        .select("line_id", F.least(*earliest_by_deletion_count).alias("earlier_id"))
        .where("earlier_id < line_id")
        .distinct()
    )
    earlier_lines = candidates.selectExpr(
        "line_id AS earlier_id", "line AS earlier_line"
    )
    pairs_with_text = pairs.join(earlier_lines.hint("merge"), "earlier_id").join(
        candidates.hint("merge"), "line_id"
    )
    is_near_duplicate = _is_within_edit_distance(
        F.col("line"), F.col("earlier_line"), max_edits
    )
    return pairs_with_text.where(is_near_duplicate).select(_LINE_KEY).distinct()


def _generate_deletion_variants(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return one row per deletion variant: `line_id`, the `variant` hash and `cuts` (deletion offsets in the variant).

    A variant's hash is the XOR of the hashes of its indexed blocks. Blocks before the last deletion come from the text
    itself and later ones from the text shifted by one character, so prefix and suffix XORs give both parts. The number
    of distinct lines sharing a variant is bounded by alphabet size and line length, not by corpus size.
    """
    last_deletion_pos = F.coalesce(F.try_element_at("cuts", F.lit(-1)), F.lit(0))
    levels = [
        lines.select("line_id", "line", F.array().cast("array<int>").alias("cuts"))
    ]
    for _ in range(max_edits - 1):
        levels.append(
            levels[-1]
            .where(last_deletion_pos < F.length("line"))
            .withColumn(
                "cut", F.explode(F.sequence(last_deletion_pos, F.length("line") - 1))
            )
            .selectExpr(
                "line_id",
                "overlay(line, '', cut + 1, 1) AS line",
                "array_append(cuts, cut) AS cuts",
            )
        )

    def split_blocks(text_expr: str) -> Column:
        return F.regexp_extract_all(
            F.expr(text_expr), F.lit(f"(?s).{{1,{_BLOCK_CHARS}}}"), 0
        )

    def hash_block(block: Column) -> Column:
        return F.when(block != "", F.xxhash64("block_no", block)).otherwise(
            F.lit(0).cast("long")
        )

    running_window = Window.partitionBy("line_id", "cuts").orderBy("block_no")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    block_hash = hash_block(F.col("own"))
    shifted_hash = hash_block(F.col("shifted"))
    block_pairs = F.arrays_zip(
        split_blocks("line").alias("own"),
        split_blocks("substring(line, 2)").alias("shifted"),
    )
    blocks = (
        union_all(levels)
        .select(
            "line_id",
            "cuts",
            F.posexplode_outer(block_pairs).alias("block_no", "block"),
        )
        .selectExpr("line_id", "cuts", "zeroifnull(block_no) AS block_no", "block.*")
        .fillna("")
        .withColumn(
            "before", F.bit_xor(block_hash).over(running_window).bitwiseXOR(block_hash)
        )
        .withColumn(
            "after",
            F.bit_xor(shifted_hash)
            .over(full_window)
            .bitwiseXOR(F.bit_xor(shifted_hash).over(running_window)),
        )
        .withColumn("uncut", F.bit_xor(block_hash).over(full_window))
    )
    # Offset -1 in the first block is a sentinel for no further deletion.
    offsets = F.sequence(
        F.when(F.col("block_no") == 0, -1).otherwise(0), F.length("own") - 1
    )
    deletion_pos = F.col("block_no") * _BLOCK_CHARS + F.col("offset")
    has_deletion = F.col("offset") >= 0
    edited_block = F.expr("left(own, offset) || substring(shifted, offset + 1)")
    variant_hash = (
        hash_block(edited_block).bitwiseXOR(F.col("before")).bitwiseXOR(F.col("after"))
    )
    return (
        blocks.withColumn("offset", F.explode(offsets))
        .where(~has_deletion | (deletion_pos >= last_deletion_pos))
        .select(
            "line_id",
            F.when(has_deletion, variant_hash)
            .otherwise(F.col("uncut"))
            .alias("variant"),
            F.when(has_deletion, F.array_append("cuts", deletion_pos))
            .otherwise(F.col("cuts"))
            .alias("cuts"),
        )
    )


def _is_within_edit_distance(left: Column, right: Column, max_edits: int) -> Column:
    """Check edit distance after stripping the common prefix and suffix, as `levenshtein` is quadratic even with a threshold."""

    def strip_prefix_and_reverse(pair: Column) -> Column:
        def extend_prefix(length: Column, step: Column) -> Column:
            prefixes_match = F.left(pair[0], length + step) == F.left(
                pair[1], length + step
            )
            return F.when(
                (step <= F.octet_length(pair[0])) & prefixes_match, length + step
            ).otherwise(length)

        prefix_length = F.aggregate(
            F.lit([2**power for power in range(29, -1, -1)]), F.lit(0), extend_prefix
        )
        return evaluate_once(
            prefix_length,
            lambda length: F.transform(
                pair, lambda text: F.reverse(F.substr(text, length + 1))
            ),
        )

    stripped_pair = evaluate_once(
        strip_prefix_and_reverse(F.array(left, right)), strip_prefix_and_reverse
    )
    return (
        evaluate_once(stripped_pair, lambda pair: F.levenshtein(pair[0], pair[1]))
        <= max_edits
    )


def _rebuild_documents(keyed_docs: DataFrame) -> DataFrame:
    retained_indices = F.coalesce("line_numbers", F.array())

    def rebuild(lines: Column) -> Column:
        def join_lines(blank_indices: Column) -> Column:
            text = F.array_join(
                F.transform(
                    F.sort_array(F.concat(retained_indices, blank_indices)),
                    lambda n: lines[n],
                ),
                "\n",
            )
            return F.struct(
                text.alias("text"),
                (F.size(lines) - F.size(blank_indices)).cast("long").alias("n_lines"),
            )

        return evaluate_once(
            F.filter(
                F.sequence(F.lit(0), F.size(lines) - 1),
                lambda n: ~_is_non_blank(lines[n]),
            ),
            join_lines,
        )

    rebuilt = keyed_docs.withColumn(
        "rebuilt",
        F.when(F.isnotnull("row.text"), evaluate_once(_split_lines(), rebuild)),
    )
    n_lines = F.zeroifnull("rebuilt.n_lines")
    return unpack_rows(
        rebuilt,
        text=F.col("rebuilt.text"),
        n_lines=n_lines,
        n_removed_lines=n_lines - F.size(retained_indices),
    )
